"""Tests for campaignmart."""

import pytest

pytest.register_assert_rewrite("tests.support")
