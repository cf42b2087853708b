"""Client-specific hooks that run at fixed stages of a load, on that client's rows only."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass, replace
from enum import Enum, auto
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignmart.clients import Clients
from campaignmart.errors import ClientError, format_error
from campaignmart.session import run_concurrently
from campaignmart.sources.scratch import materialize
from campaignmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class Stage(Enum):
    """The pipeline stage at which a hook runs, which determines its signature.

    MAIL_PLAN, INFERRED_CODES, GIFT_CODES, TRANSACTIONS, DONOR_DETAILS: `function(df) -> df`.
    DONORS: `function(donors_df, gifts_df) -> donors_df`.
    GIFTS_LOADED, PUBLISHED: `function(warehouse, clients)`, called for its side effects.
    """

    MAIL_PLAN = auto()
    INFERRED_CODES = auto()
    GIFT_CODES = auto()
    TRANSACTIONS = auto()
    GIFTS_LOADED = auto()
    DONOR_DETAILS = auto()
    DONORS = auto()
    PUBLISHED = auto()


@dataclass(frozen=True)
class Hook:
    """A named function that runs at one stage for a set of clients."""

    name: str
    stage: Stage
    function: Callable
    clients: Clients
    optional: bool = False


@dataclass(frozen=True)
class HookFailure:
    """A non-fatal hook failure and the clients it affected."""

    clients: Clients
    hook: Hook
    error: str


class Hooks:
    """A registry of hooks, which run in registration order.

    A failed required hook raises `ClientError` for its clients. A failed optional hook leaves the rows unchanged
    and is recorded in `failures`. Post-publish failures are also only recorded, since the load has already finished.
    """

    def __init__(self, hooks: Iterable[Hook] = ()):
        self._hooks = list(hooks)
        self.failures: list[HookFailure] = []

    def register(
        self,
        name: str,
        stage: Stage,
        function: Callable,
        clients: Iterable[str],
        optional: bool = False,
    ) -> Hooks:
        """Add a hook and return the registry."""
        self._hooks.append(Hook(name, stage, function, Clients.of(clients), optional))
        return self

    def for_clients(self, clients: Collection[str] | None) -> Hooks:
        """Return a new registry scoped to `clients` (all clients if None), with no recorded failures."""
        return Hooks(
            hook if clients is None else replace(hook, clients=hook.clients & clients)
            for hook in self._hooks
        )

    def any_at(self, stage: Stage) -> bool:
        """Check whether any client has a hook registered for the stage."""
        return any(hook.stage is stage and hook.clients for hook in self._hooks)

    def apply(self, stage: Stage, df: DataFrame, *context_dfs: DataFrame) -> DataFrame:
        """Apply each client's hooks to its rows. Columns added by a hook are null for other clients."""
        groups = self._clients_by_chain(stage)
        if not groups:
            return df
        split_dfs = _split_by_client_groups(df, [clients for _, clients in groups])
        branches = (
            partial(self._apply_chain, chain, clients, group_df, context_dfs)
            for (chain, clients), group_df in zip(groups, split_dfs[1:], strict=True)
        )
        union = partial(DataFrame.unionByName, allowMissingColumns=True)
        return reduce(union, run_concurrently(df.sparkSession, *branches), split_dfs[0])

    def notify(
        self, stage: Stage, warehouse: Warehouse, clients: Collection[str]
    ) -> None:
        """Run the stage's side-effect hooks for the given clients."""
        for hook in self.for_clients(clients)._hooks:
            if hook.stage is stage and hook.clients:
                try:
                    hook.function(warehouse, hook.clients)
                except Exception as error:
                    self._fail(hook, hook.clients, error)

    def _clients_by_chain(self, stage: Stage) -> list[tuple[list[Hook], Clients]]:
        """Group clients by hook chain so that clients with the same hooks share a branch of the query plan."""
        hooks = [hook for hook in self._hooks if hook.stage is stage and hook.clients]
        groups = (
            [([], reduce(Clients.__or__, (hook.clients for hook in hooks)))]
            if hooks
            else []
        )
        for hook in hooks:
            with_hook = [
                ([*chain, hook], clients & hook.clients) for chain, clients in groups
            ]
            without_hook = [
                (chain, clients - hook.clients) for chain, clients in groups
            ]
            groups = [
                (chain, clients)
                for chain, clients in with_hook + without_hook
                if clients
            ]
        return groups

    def _apply_chain(
        self,
        chain: Iterable[Hook],
        clients: Clients,
        df: DataFrame,
        context_dfs: Iterable[DataFrame],
    ) -> DataFrame:
        context_dfs = [clients.keep(context_df) for context_df in context_dfs]
        for hook in chain:
            try:
                result_df = hook.function(df, *context_dfs)
                # DataFrames are lazy, so materialize an optional hook's output here, where its errors can be caught.
                df = materialize(result_df) if hook.optional else result_df
            except Exception as error:
                self._fail(hook, clients, error)
        return df

    def _fail(self, hook: Hook, clients: Clients, error: Exception) -> None:
        if not (hook.optional or hook.stage is Stage.PUBLISHED):
            raise ClientError(
                clients, f"hook {hook.name} failed: {format_error(error)}"
            ) from error
        log.warning(
            "Optional hook %s failed for %s: %s",
            hook.name,
            clients,
            format_error(error),
        )
        self.failures.append(HookFailure(clients, hook, format_error(error)))


def _split_by_client_groups(df: DataFrame, groups: list[Clients]) -> list[DataFrame]:
    """Return a DataFrame for the ungrouped clients, followed by one for each client group.

    Each split would recompute or rescan the full input, so with multiple groups it is cheaper to materialize the
    input partitioned by group first.
    """
    tagged_df = df.withColumn("_part", F.lit(0))
    for i, clients in enumerate(groups, 1):
        tagged_df = (
            clients.flag(tagged_df, "_own")
            .withColumn("_part", F.expr(f"if(_own, {i}, _part)"))
            .drop("_own")
        )
    if len(groups) > 1:
        tagged_df = materialize(tagged_df, partition_by="_part")
    return [
        tagged_df.filter(f"_part = {i}").drop("_part") for i in range(len(groups) + 1)
    ]
