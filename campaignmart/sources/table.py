"""Parquet tables with upserts and atomic commits.

Plain Parquet has no MERGE, and overwriting a directory breaks concurrent readers. Each write therefore goes
to a new directory, a *layer*, and a numbered commit file then lists the layers that make up the table. Upserts
are merge-on-read: only changed rows are written, and readers take each key from the latest layer containing it.
Files are never modified or deleted, so a DataFrame keeps reading the snapshot it was created from.
"""

import json
import operator
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from functools import cached_property, reduce
from itertools import dropwhile, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campaignmart.errors import (
    ConcurrentWriteError,
    MissingTableError,
    SchemaMismatchError,
)
from campaignmart.functions.dates import now
from campaignmart.operators.columns import (
    compare_schemas,
    conform_to_schema,
    empty_frame,
    quote_identifier,
)
from campaignmart.operators.joins import lookup_join
from campaignmart.sources.files import HadoopPath

TOMBSTONE_COLUMN = "is_removed"
# Default codec, used unless the session configures another.
COMPRESSION = "zstd"
MAX_LAYERS = 12
# Upsert layers are compacted into the rest of the table once they reach this fraction of its size.
MAX_MERGED_SHARE = 0.25

_CODEC_CONF = "spark.sql.parquet.compression.codec"

RowFilter = Callable[[DataFrame], DataFrame]
Scope = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class _Layer:
    folder: str
    supersedes_keys: bool = False
    deleted: list[Scope] = field(default_factory=list)
    # Scope covering all of the layer's non-deleted rows, if known.
    scope: Scope | None = None
    # Original write time of the layer's latest rows, as an ISO 8601 string in UTC.
    written: str = ""


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    schema: StructType | None = None
    layers: list[_Layer] = field(default_factory=list)


class Table:
    """A stored table with an optional merge key and an optional declared schema.

    Rows written to a keyed table may set the `is_removed` tombstone flag. A tombstone soft-deletes its key,
    so that a load can distinguish a deleted key from one it has never seen.
    Without a declared schema, the table uses the schema of its latest write. Only one job may write at a time.
    With `by_client`, data is partitioned by client, so reads of a single client use partition pruning.
    """

    def __init__(
        self,
        path: HadoopPath,
        key: Sequence[str] = (),
        schema: str | None = None,
        by_client: bool = False,
    ):
        self.path = path
        self.key = list(key)
        self._by_client = by_client
        self._declaration = schema
        self._spark = path.spark
        self._last_seen = _Commit()
        self._writing = threading.RLock()

    def exists(self) -> bool:
        return self._latest().number > 0

    def declares(self, column: str) -> bool:
        return bool(self._declaration) and column in self._declared_schema.names

    def schema_changed(self) -> bool:
        """Return whether the stored schema differs from the declared schema."""
        stored_schema = self._latest().schema
        return bool(
            stored_schema
            and self._declaration
            and compare_schemas(stored_schema, self._declared_schema)
        )

    def read(self, row_filter: RowFilter | None = None) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table has a declared schema but no writes yet.

        `row_filter` may filter the rows or join them to a lookup. It runs before superseded rows are dropped,
        which avoids shuffling the whole table when only a subset is needed.
        """
        df = self.read_with_removed(row_filter)
        return (
            df.filter(f"NOT {TOMBSTONE_COLUMN}").drop(TOMBSTONE_COLUMN)
            if self.key
            else df
        )

    def read_with_removed(self, row_filter: RowFilter | None = None) -> DataFrame:
        """Like `read`, but include tombstones and the `is_removed` flag."""
        return self._rows(self._latest(), row_filter)

    def read_since(self, since: datetime) -> DataFrame:
        """Like `read_with_removed`, but may skip rows written before `since` (UTC)."""
        latest = self._latest()
        recent_layers = dropwhile(
            lambda layer: "" < layer.written < since.isoformat(), latest.layers
        )
        return self._rows(replace(latest, layers=list(recent_layers)))

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows and the schema."""
        self._write(df, keep=lambda layers: [])

    def append(self, df: DataFrame) -> None:
        """Append rows without checking for existing keys."""
        self._write(df, keep=list)

    def merge(self, df: DataFrame) -> None:
        """Upsert rows, replacing all stored rows with the same key. Key comparison is null-safe."""
        if not self.key or not set(self.key) <= set(df.columns):
            raise SchemaMismatchError(
                f"Rows merged into {self.path} must carry its key {self.key}."
            )
        if self.schema_changed():
            raise SchemaMismatchError(
                f"The declared schema of {self.path} has changed; load it in full."
            )
        if self._declaration and (
            type_mismatches := compare_schemas(self._declared_schema, df.schema).retyped
        ):
            raise SchemaMismatchError(
                f"Rows merged into {self.path} have other types than declared: {type_mismatches}."
            )
        self._write(df, keep=list, supersedes_keys=True)

    def replace(self, df: DataFrame, **scope: Iterable[str]) -> None:
        """Atomically overwrite the rows in scope, ignoring input rows outside it: `replace(df, client=["a"])`."""
        sorted_scope = {name: sorted(values) for name, values in scope.items()}
        self._write(
            df.filter(_build_scope_predicate(sorted_scope)),
            keep=lambda layers: _apply_delete(layers, sorted_scope),
            scope=sorted_scope,
        )

    def delete(self, **scope: Iterable[str]) -> None:
        """Delete the rows in scope, or all rows if there is no scope."""
        sorted_scope = {name: sorted(values) for name, values in scope.items()}
        with self._writing:
            latest = self._latest()
            if latest.layers:
                self._commit(
                    latest,
                    latest.schema,
                    _apply_delete(latest.layers, sorted_scope) if sorted_scope else [],
                )

    def compact(self) -> None:
        """Rewrite the table as one layer of well-sized files that any Parquet reader can use."""
        with self._writing:
            self.overwrite(self.read_with_removed().hint("rebalance"))

    def unused_folders(self) -> list[str]:
        """List unreferenced layer directories, for a retention job to delete once their readers have finished."""
        referenced_dirs = {layer.folder for layer in self._latest().layers}
        return [
            str(self.path / "layers" / name)
            for name in (self.path / "layers").names()
            if name not in referenced_dirs
        ]

    @cached_property
    def _declared_schema(self) -> StructType:
        if self._declaration is None:
            raise MissingTableError(f"The table {self.path} has not been written.")
        return StructType.fromDDL(
            f"{self._declaration}, {TOMBSTONE_COLUMN} boolean"
            if self.key
            else self._declaration
        )

    def _commit_file(self, version: int) -> HadoopPath:
        return self.path / "commits" / f"{version:010d}.json"

    def _latest(self) -> _Commit:
        """Return the latest commit, listing the commit directory only if the cached commit is missing or stale."""
        commit = self._last_seen
        if commit.number and not self._commit_file(commit.number + 1).exists():
            return commit
        if commit_files := (self.path / "commits").names("*.json"):
            metadata = json.loads(
                (self.path / "commits" / commit_files[-1]).read_text()
            )
            layers = [_Layer(**layer) for layer in metadata["layers"]]
            self._last_seen = commit = _Commit(
                metadata["number"], StructType.fromJson(metadata["schema"]), layers
            )
        return commit

    def _rows(self, commit: _Commit, row_filter: RowFilter | None = None) -> DataFrame:
        layer_dfs, upsert_key_dfs = [], []
        if not commit.layers:
            layer_dfs.append(
                empty_frame(self._spark, commit.schema or self._declared_schema)
            )
        for index, layer in enumerate(commit.layers):
            layer_df = self._read_layer(layer, commit.schema)
            if index and layer.supersedes_keys:
                upsert_key_dfs.append(
                    layer_df.selectExpr(*self.key, f"{index} AS _later")
                )
            for scope in layer.deleted:
                layer_df = layer_df.filter(~_build_scope_predicate(scope))
            layer_dfs.append(layer_df.withColumn("_layer", F.lit(index)))
        df = reduce(DataFrame.union, layer_dfs)
        if row_filter:
            df = row_filter(df)
        if upsert_key_dfs:
            df = lookup_join(
                df,
                reduce(DataFrame.union, upsert_key_dfs),
                self.key,
                "left_anti",
                "_layer < _later",
            )
        return df.drop("_layer")

    def _write(
        self,
        df: DataFrame,
        keep: Callable[[list], list],
        supersedes_keys: bool = False,
        scope: Scope | None = None,
    ) -> None:
        """Write `df` as a new layer on top of the existing layers returned by `keep`."""
        if self.key:
            df = df.withColumn(
                TOMBSTONE_COLUMN,
                F.expr(
                    f"{TOMBSTONE_COLUMN} IS TRUE"
                    if TOMBSTONE_COLUMN in df.columns
                    else "false"
                ),
            )
        if self._declaration:
            df = conform_to_schema(df, self._declared_schema)
        with self._writing:
            latest = self._latest()
            layers = keep(latest.layers)
            if layers and compare_schemas(latest.schema, df.schema):
                layers = [self._fold(replace(latest, layers=layers), df.schema)]
            elif len(layers) >= MAX_LAYERS:
                layers = self._fewer_layers(replace(latest, layers=layers), df.schema)
            layer = _Layer(
                self._write_layer(df),
                supersedes_keys,
                scope=scope,
                written=now().isoformat(),
            )
            self._commit(latest, df.schema, [*layers, layer])

    def _fewer_layers(self, commit: _Commit, schema: StructType) -> list[_Layer]:
        """Compact the longest run of upsert layers with the same deletes if it is small, or else all layers."""
        runs = [
            list(run)
            for _, run in groupby(
                commit.layers, lambda layer: (layer.supersedes_keys, layer.deleted)
            )
        ]
        upsert_layers = max(runs, key=lambda run: len(run) * run[0].supersedes_keys)
        sizes = {
            layer.folder: (self.path / "layers" / layer.folder).size()
            for layer in commit.layers
        }
        is_small = sum(
            sizes[layer.folder] for layer in upsert_layers
        ) < MAX_MERGED_SHARE * sum(sizes.values())
        if not (
            is_small and len(upsert_layers) > 1 and upsert_layers[0].supersedes_keys
        ):
            return [self._fold(commit, schema)]
        # Deleted rows still supersede older versions, so include them in the compaction and reapply the deletes.
        compacted_layer = self._fold(
            replace(
                commit, layers=[replace(layer, deleted=[]) for layer in upsert_layers]
            ),
            schema,
        )
        upsert_layers[:] = [replace(compacted_layer, deleted=upsert_layers[0].deleted)]
        return [layer for run in runs for layer in run]

    def _fold(self, commit: _Commit, schema: StructType) -> _Layer:
        df = conform_to_schema(self._rows(commit), schema).hint("rebalance")
        last_write_ts = max(layer.written for layer in commit.layers)
        return _Layer(
            self._write_layer(df),
            commit.layers[0].supersedes_keys,
            written=last_write_ts,
        )

    def _read_layer(self, layer: _Layer, schema: StructType) -> DataFrame:
        df = self._spark.read.schema(schema).parquet(
            str(self.path / "layers" / layer.folder)
        )
        if not self._by_client:
            return df
        # Spark moves the partition column to the end and reads empty partition values as null.
        columns = (
            (
                "coalesce(client, '') AS client"
                if name == "client"
                else quote_identifier(name)
            )
            for name in schema.names
        )
        return df.selectExpr(*columns)

    def _write_layer(self, df: DataFrame) -> str:
        layer_dir = uuid.uuid4().hex
        writer = df.write.option(
            "compression", self._spark.conf.get(_CODEC_CONF, COMPRESSION)
        )
        writer.parquet(
            str(self.path / "layers" / layer_dir),
            partitionBy="client" if self._by_client else None,
        )
        return layer_dir

    def _commit(
        self, previous: _Commit, schema: StructType, layers: list[_Layer]
    ) -> None:
        version = previous.number + 1
        metadata = {
            "number": version,
            "schema": schema.jsonValue(),
            "layers": [asdict(layer) for layer in layers],
        }
        temp_file = self.path / "commits" / f"{uuid.uuid4().hex}.draft"
        temp_file.write_text(json.dumps(metadata))
        try:
            temp_file.move_to(self._commit_file(version))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"Another job wrote to {self.path} first; this write is void."
            ) from error
        self._last_seen = _Commit(version, schema, layers)


def _build_scope_predicate(scope: Scope) -> Column:
    in_scope = reduce(
        operator.and_, (F.col(name).isin(*values) for name, values in scope.items())
    )
    return F.coalesce(in_scope, F.lit(False))


def _apply_delete(layers: list[_Layer], scope: Scope) -> list[_Layer]:
    """Return the layers with a delete applied. Fully deleted layers are dropped and unaffected ones are unchanged."""
    remaining_layers = []
    for layer in layers:
        if (
            layer.scope is not None
            and len(scope) == 1
            and layer.scope.keys() == scope.keys()
        ):
            remaining_scope = {
                name: sorted({*layer.scope[name]} - {*values})
                for name, values in scope.items()
            }
            if not any(remaining_scope.values()):
                continue
            if remaining_scope != layer.scope:
                layer = replace(
                    layer, scope=remaining_scope, deleted=[*layer.deleted, scope]
                )
        elif all(scope.values()) and scope not in layer.deleted:
            layer = replace(layer, deleted=[*layer.deleted, scope])
        remaining_layers.append(layer)
    return remaining_layers
