"""Atomic updates to plain Parquet tables using the write-audit-publish pattern.

Parquet directories support neither ``DELETE`` nor transactions, and overwriting one in place exposes partial writes
to readers. Data directories under ``<table>/data`` are therefore immutable, and a small JSON manifest under
``<table>/versions`` lists the directories in each version. An update writes its directories and returns a *draft*
snapshot, which can be read and validated like any other version. Publishing the draft is a single rename.

Unpublished drafts, such as those from a failed audit or a crashed run, are invisible to readers. This module never
deletes files. The file system must support atomic directory renames.
"""

import json
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit
from pyspark.sql.types import StringType, StructType

from marginbook.functions.packing import pack_text, unpack_text
from marginbook.operators.joins import (
    null_safe_join,
    filter_by_keys,
    flag_possible_matches,
)
from marginbook.operators.sizes import memory_size_expr, fits_broadcast, is_small
from marginbook.operators.unions import union_by_name
from marginbook.scratch import COMPRESSION, materialize_measured
from marginbook.storage import files
from marginbook.storage.schemas import enforce_schema

_MANIFEST_FILE = "version.json"
_FILE, _PART = "_file", "_part"
_DATA_DIR_EXPR = f"regexp_extract({_FILE}, '(data/[0-9a-f]{{32}}(/taken=false)?(/{_PART}=[^/]*)?)/[^/]*$')"

# Takes the existing rows and an incoming batch, and returns the existing rows that the batch replaces.
Search = Callable[[DataFrame, DataFrame], DataFrame]


class ConcurrentUpdate(RuntimeError):
    """Raised when another writer published this version first. The table is intact; reopen it and retry."""


@dataclass(frozen=True)
class Snapshot:
    """A published or draft version of a table. Version 0 means the table does not exist yet.

    If ``layout`` is set, writes are partitioned by that SQL expression, for example by day. If ``name`` is set, each
    publish points the view with that name at the new version.
    """

    spark: SparkSession
    root: str
    version: int = 0
    schema: StructType | None = None
    live_folders: Sequence[str] = ()
    added_folders: Sequence[str] = ()
    removed_folders: Sequence[str] = ()
    properties: Mapping[str, Any] = field(default_factory=dict)
    layout: str | None = None
    name: str | None = None

    @property
    def exists(self) -> bool:
        return self.version > 0

    def rows(self) -> DataFrame:
        """Return all rows as of this version."""
        return self._read(self.live_folders)

    def added(self) -> DataFrame:
        """Return the rows added in this version."""
        return self._read(self.added_folders)

    def kept(self) -> DataFrame:
        """Return the rows carried over from the previous version."""
        added_dirs = set(self.added_folders)
        return self._read(
            [name for name in self.live_folders if name not in added_dirs]
        )

    def removed(self) -> DataFrame:
        """Return the rows removed in this version."""
        return self._read(self.removed_folders)

    def overwrite(self, df: DataFrame) -> "Snapshot":
        """Return a draft that replaces all rows with ``df``. This is the only write that may change the schema."""
        new_dirs = self._write(df)
        return replace(
            self._draft(new_dirs, new_dirs, self.live_folders), schema=df.schema
        )

    def append(self, df: DataFrame) -> "Snapshot":
        """Return a draft with ``df`` appended."""
        if not self.exists:
            return self.overwrite(df)
        new_dirs = self._write(enforce_schema(df, self.schema))
        return self._draft([*self.live_folders, *new_dirs], new_dirs, [])

    def append_new(self, df: DataFrame, key_cols: Sequence[str]) -> "Snapshot":
        """Return a draft that appends only the rows of ``df`` whose key is not already in the table."""
        if self.exists:
            df = null_safe_join(
                df,
                filter_by_keys(self.rows().select(*key_cols), df.select(*key_cols)),
                key_cols,
                "left_anti",
            )
        return self.append(df)

    def replace_keys(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        stale: DataFrame | None = None,
        search: Search | None = None,
    ) -> "Snapshot":
        """Return a draft that upserts ``df``, replacing all existing rows that match on ``key_cols``.

        Keys need not be unique on either side, and matching is null-safe. If given, ``stale`` supplies the full set
        of keys to delete instead of the keys in ``df``. Pass a custom ``search`` to run validation in the same scan
        that finds the matching rows.
        """
        if not self.exists:
            return self.overwrite(df)
        new_dirs = self._write(enforce_schema(df, self.schema))
        retained_dirs, removed_dirs = self._take_out(
            self._read(new_dirs) if stale is None else stale, key_cols, search
        )
        return self._draft([*retained_dirs, *new_dirs], new_dirs, removed_dirs)

    def merge(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ) -> "Snapshot":
        """Return a draft that replaces the rows matching ``df`` with ``combine`` applied to their union with ``df``."""
        if not self.exists:
            return self.overwrite(combine(df))
        df = enforce_schema(df, self.schema)
        retained_dirs, removed_dirs = self._take_out(df, key_cols)
        new_dirs = self._write(
            enforce_schema(combine(self._read(removed_dirs).union(df)), self.schema)
        )
        return self._draft([*retained_dirs, *new_dirs], new_dirs, removed_dirs)

    def restore(self, version: int) -> "Snapshot":
        """Return a draft that restores the rows and properties of an earlier version. No data is copied."""
        if not 0 < version <= self.version:
            raise FileNotFoundError(f"{self.root} has no version {version}")
        target = open_table(self.spark, self.root, version)
        current_dirs = set(self.live_folders)
        target_dirs = set(target.live_folders)
        draft = self._draft(
            target.live_folders,
            sorted(target_dirs - current_dirs),
            sorted(current_dirs - target_dirs),
        )
        return replace(
            draft,
            schema=target.schema,
            properties=target.properties,
            layout=target.layout,
        )

    def named(self, name: str | None) -> "Snapshot":
        """Return a copy with its SQL view name set to ``name``, or unchanged if no name is given."""
        if name and not re.fullmatch(r"\w+(\.\w+){0,2}", name, re.ASCII):
            raise ValueError(f"{name!r} is not a plain SQL name")
        return replace(self, name=name or self.name)

    def noting(self, **properties: Any) -> "Snapshot":
        """Return a copy with ``properties`` (JSON values) set. They commit with the data and carry forward."""
        return replace(self, properties={**self.properties, **properties})

    def publish(self) -> "Snapshot":
        """Commit this draft as the table's current version.

        Renaming a directory onto an existing one never overwrites the existing manifest, so concurrent writers can
        detect a conflict by reading the manifest back and checking the writer ID.
        """
        writer_id = uuid4().hex
        manifest = {
            "writer": writer_id,
            "schema": self.schema.jsonValue(),
            "live_folders": self.live_folders,
            "added_folders": self.added_folders,
            "removed_folders": self.removed_folders,
            "properties": self.properties,
            "layout": self.layout,
            "name": self.name,
        }
        pending_dir = f"{self.root}/pending/{writer_id}"
        files.write_text(
            self.spark, f"{pending_dir}/{_MANIFEST_FILE}", json.dumps(manifest)
        )
        files.rename(self.spark, pending_dir, _get_version_dir(self.root, self.version))
        if _read_manifest(self.spark, self.root, self.version)["writer"] != writer_id:
            raise ConcurrentUpdate(
                f"version {self.version} of {self.root} was published by another writer"
            )
        self.show_by_name()
        return self

    def show_by_name(self) -> None:
        """Create or replace the session catalog view over the current version, if the table has a name."""
        if not self.name:
            return
        current = open_table(self.spark, self.root)
        if current.live_folders:
            columns = ", ".join(f"`{column}`" for column in current.schema.names)
            query = f"SELECT {columns} FROM parquet.`{self.root}/{{{','.join(current.live_folders)}}}`"
        else:
            null_exprs = (
                f"CAST(NULL AS {col.dataType.simpleString()}) AS `{col.name}`"
                for col in current.schema
            )
            query = f"SELECT {', '.join(null_exprs)} LIMIT 0"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {query}")

    def _draft(
        self, live: Sequence[str], added: Sequence[str], removed: Sequence[str]
    ) -> "Snapshot":
        return replace(
            self,
            version=self.version + 1,
            live_folders=live,
            added_folders=added,
            removed_folders=removed,
        )

    def _read(self, data_dirs: Sequence[str]) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(f"no table has been published at {self.root}")
        if not data_dirs:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(*(f"{self.root}/{name}" for name in data_dirs))

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition value to avoid small files. String columns are packed for the shuffle."""
        if not self.layout:
            return df
        string_cols = [
            column.name for column in df.schema if column.dataType == StringType()
        ]
        df = df.withColumn(_PART, expr(self.layout))
        df = df.withColumns(
            {name: expr(pack_text(f"`{name}`")) for name in string_cols}
        ).hint("rebalance", _PART)
        return df.withColumns(
            {name: expr(unpack_text(f"`{name}`")) for name in string_cols}
        ).drop(_PART)

    def _store(self, df: DataFrame, *partition_cols: str) -> str:
        data_dir = f"data/{uuid4().hex}"
        if self.layout:
            df = df.withColumn(_PART, expr(self.layout))
            partition_cols += (_PART,)
        df.write.parquet(
            f"{self.root}/{data_dir}",
            partitionBy=partition_cols or None,
            compression=COMPRESSION,
        )
        return data_dir

    def _folders_in(self, data_dir: str) -> list[str]:
        if self.layout:
            return [
                f"{data_dir}/{name}"
                for name in files.names(self.spark, f"{self.root}/{data_dir}/{_PART}=*")
            ]
        return [data_dir] if files.exists(self.spark, f"{self.root}/{data_dir}") else []

    def _write(self, df: DataFrame) -> list[str]:
        return self._folders_in(self._store(self._gathered(df)))

    def _take_out(
        self, batch_df: DataFrame, key_cols: Sequence[str], search: Search | None = None
    ) -> tuple[list, list]:
        """Delete the keys in ``batch_df`` using copy-on-write, and return the retained and removed directories."""
        if not self.live_folders:
            return [], []
        full_rewrite = not search and is_small(self.rows())
        if full_rewrite:
            affected_dirs, keys_df, needs_prefilter = (
                set(self.live_folders),
                batch_df.select(*key_cols).distinct(),
                False,
            )
        else:
            affected_dirs, keys_df, keys_size = self._folders_holding(
                batch_df, key_cols, search
            )
            needs_prefilter = not fits_broadcast(keys_size)
            keys_df = keys_df if needs_prefilter else broadcast(keys_df)
        unaffected_dirs = [
            name for name in self.live_folders if name not in affected_dirs
        ]
        if not affected_dirs:
            return unaffected_dirs, []
        existing_df = self._read(sorted(affected_dirs))
        delete_keys_df = keys_df.withColumn("taken", lit(True))
        # Rows read directly from partition directories are already clustered and need no rebalance.
        is_clustered = not full_rewrite and all(
            f"/{_PART}=" in name for name in affected_dirs
        )
        if needs_prefilter:
            flagged_df = flag_possible_matches(existing_df, keys_df, "_likely")
            candidates_df = null_safe_join(
                flagged_df.filter("_likely"), delete_keys_df, key_cols, "left"
            )
            candidates_df = (
                self._gathered(candidates_df) if is_clustered else candidates_df
            )
            marked_df = union_by_name(
                candidates_df, flagged_df.filter("NOT _likely")
            ).drop("_likely")
        else:
            marked_df = null_safe_join(existing_df, delete_keys_df, key_cols, "left")
        data_dir = self._store(
            (marked_df if is_clustered else self._gathered(marked_df)).fillna(
                {"taken": False}
            ),
            "taken",
        )
        return unaffected_dirs + self._folders_in(
            f"{data_dir}/taken=false"
        ), self._folders_in(f"{data_dir}/taken=true")

    def _folders_holding(
        self, batch_df: DataFrame, key_cols: Sequence[str], search: Search | None
    ) -> tuple[set, DataFrame, int]:
        """Return the directories matching ``batch_df``, the matched keys and their size, in one column-pruned scan."""
        existing_df = self.rows().withColumn(_FILE, F.col("_metadata.file_path"))
        matched_df = (
            search(existing_df, batch_df)
            if search
            else filter_by_keys(existing_df, batch_df.select(*key_cols))
        )
        key_locations_df, metrics = materialize_measured(
            matched_df.selectExpr(*key_cols, f"{_DATA_DIR_EXPR} AS _folder").distinct(),
            folders="concat_ws(',', collect_set(_folder))",
            size=memory_size_expr(key_cols),
        )
        return (
            set(metrics["folders"].split(",")) - {""},
            key_locations_df.select(*key_cols).distinct(),
            metrics["size"],
        )


def _get_version_dir(root: str, version: int) -> str:
    return f"{root}/versions/{version:010d}"


def _read_manifest(spark: SparkSession, root: str, version: int) -> dict[str, Any]:
    return json.loads(
        files.read_text(spark, f"{_get_version_dir(root, version)}/{_MANIFEST_FILE}")
    )


def open_table(spark: SparkSession, root: str, version: int | None = None) -> Snapshot:
    """Load the table at ``root`` as of ``version``, which defaults to the latest."""
    if version is None:
        version = int(files.last_name(spark, f"{root}/versions/[0-9]*") or 0)
    if version == 0:
        return Snapshot(spark, root)
    manifest = _read_manifest(spark, root, version)
    return Snapshot(
        spark,
        root,
        version,
        StructType.fromJson(manifest["schema"]),
        manifest["live_folders"],
        manifest["added_folders"],
        manifest["removed_folders"],
        manifest["properties"],
        manifest["layout"],
        manifest["name"],
    )


def sync_derived_table(
    source: Snapshot,
    target_root: str,
    apply_change: Callable[[Snapshot, Snapshot], Snapshot],
) -> Snapshot:
    """Incrementally update a derived table from ``source``, one source version at a time.

    ``apply_change(target, change)`` returns a draft of the target's next version. The source version is committed
    atomically with that draft, so each change is applied exactly once across failures and reruns.
    """
    target = open_table(source.spark, target_root)
    for version in range(
        target.properties.get("source_version", 0) + 1, source.version + 1
    ):
        change = (
            source
            if version == source.version
            else open_table(source.spark, source.root, version)
        )
        target = apply_change(target, change).noting(source_version=version).publish()
    return target
