"""Column expressions for source codes and the labels and keys derived from them.

A source code identifies one mailing in 14 characters: campaign (7), package (4) and audience segment (3).
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from campaignmart.functions import ColumnOrName, column
from campaignmart.functions.text import MISSING_TEXT, is_missing, null_to_empty

CODE_LENGTH = 14
PACKAGE_START = 8
PACKAGE_LENGTH = 4
SEGMENT_START = 12
ANY_SEGMENT = "XXX"
LANDING_PACKAGE = "LAND"


class ChannelRule(NamedTuple):
    """Maps campaign codes with the prefix `start` and any suffix in `endings` to a reporting `channel`."""

    channel: str
    start: str
    endings: Sequence[str] = ("",)


# Reporting channels by campaign code; the first matching rule takes precedence.
CHANNEL_RULES = (
    ChannelRule("Renewal", "DM", ("R", "E")),
    ChannelRule("Lapsed", "DM", ("L",)),
    ChannelRule("ACQ", "DM", ("A",)),
    ChannelRule("Leadership", "SO", ("S", "R", "W")),
    ChannelRule("Corporate", "CR", ("T", "F")),
    ChannelRule("Corporate", "CRD"),
)


def report_channel(
    campaign_code: ColumnOrName, rules: Sequence[ChannelRule] = CHANNEL_RULES
) -> Column:
    """Return the channel of the first rule matching the campaign code, or null if none matches."""
    code = column(campaign_code)
    return F.coalesce(
        *(
            F.when(code.startswith(rule.start) & code.endswith(suffix), rule.channel)
            for rule in rules
            for suffix in rule.endings
        )
    )


def is_missing_source_code(code: ColumnOrName) -> Column:
    """Check whether a source code is null or a missing-value placeholder."""
    return is_missing(code, (*MISSING_TEXT, "NONE"))


def padded_code(code: ColumnOrName, trailing_only: bool = False) -> Column:
    """Remove 'nan' placeholders left by missing code parts and right-pad with 'X'. Long codes are not truncated.

    `trailing_only` preserves 'nan' inside a word, as in 'DMFinance'.
    """
    cleaned_code = F.regexp_replace(code, r"(nan)+\z" if trailing_only else "nan", "")
    return F.concat(
        cleaned_code, F.repeat(F.lit("X"), CODE_LENGTH - F.length(cleaned_code))
    )


def masked_code(code: ColumnOrName, campaign_code: ColumnOrName) -> Column:
    """Insert a '___' placeholder before the segment for acquisition campaigns; otherwise append it."""
    placeholder = F.lit("___")
    is_acquisition = F.endswith(campaign_code, F.lit("A"))
    return F.when(
        is_acquisition, F.overlay(code, placeholder, SEGMENT_START, 0)
    ).otherwise(F.concat(code, placeholder))


def resolve_package_code(package: ColumnOrName, code: ColumnOrName) -> Column:
    """Return the landing-page package code if the source code specifies it, otherwise `package`."""
    is_landing_page = (
        F.substring(code, PACKAGE_START, PACKAGE_LENGTH) == LANDING_PACKAGE
    )
    return F.when(is_landing_page, LANDING_PACKAGE).otherwise(column(package))


def curated_key(key_type: str, value: ColumnOrName) -> Column:
    """Build the join key from gifts to the source-code table: 'CLIENT_' + key_type + value."""
    return F.concat(
        F.upper("client"),
        F.lit(f"_{key_type}"),
        null_to_empty(column(value).cast("string")),
    )


def fallback_campaign_name() -> Column:
    """Build a default name, such as 'FY24_March_Member Card', for a planned mailing with no campaign name."""
    year_label = F.expr("concat('FY', right(string(fy), 2))")
    return F.concat_ws(
        "_",
        year_label,
        F.date_format("mail_date", "MMMM"),
        null_to_empty("package_name"),
    )


def planned_campaign_label() -> Column:
    """Build a 'CLIENT-code-name-MD_FY2024' label, using the source code if both code and name are missing."""
    client = F.upper("client")
    label = F.regexp_replace(
        F.concat_ws("-", client, null_to_empty("campaign_code"), "campaign_name"),
        r"-\z",
        "",
    )
    return F.concat_ws(
        "-", label, F.when(label == client, F.col("source_code")), _mail_year_tag()
    )


def inferred_campaign_label() -> Column:
    """Build the most descriptive label available from a gift's campaign code, campaign name and source code."""
    identifier = F.coalesce(
        F.concat("campaign_code", F.lit("-"), "campaign_name"),
        "campaign_code",
        F.concat(F.lit("CN "), "campaign_name"),
        "source_code",
    )
    return F.concat_ws("-", F.upper("client"), identifier, _mail_year_tag())


def _mail_year_tag() -> Column:
    return F.expr("concat('MD_FY', string(fy))")
