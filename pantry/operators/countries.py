"""Country lookups: alias resolution, rare-value pruning and encoding by dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.functions.countries import collapse_multivalued
from pantry.functions.text import null_if_sentinel, trim_blanks
from pantry.operators.joins import lookup_join
from pantry.session import materialize


def unique_aliases(aliases: DataFrame, alias_col: str = "alias", canonical_col: str = "canonical") -> DataFrame:
    """One row per alias whose rows agree on the canonical name (a NULL canonical is a
    value too). Exactly repeated rows count once; conflicting aliases are left out."""
    canonical = F.col(canonical_col)
    per_alias = aliases.groupBy(alias_col).agg(
        F.min(canonical).alias("_lo"),
        F.max(canonical).alias("_hi"),
        F.count_if(canonical.isNull()).alias("_nulls"),
        F.count(F.lit(1)).alias("_rows"),
    )
    agree = ((F.col("_nulls") == 0) & (F.col("_lo") == F.col("_hi"))) | (F.col("_nulls") == F.col("_rows"))
    return per_alias.filter(agree).select(F.col(alias_col).alias("_alias"), F.col("_lo").alias("_canonical"))


def resolve_aliases(
    df: DataFrame, col: str, aliases: DataFrame, alias_col: str = "alias", canonical_col: str = "canonical"
) -> DataFrame:
    """Replaces a whole cell equal to an alias by its canonical name, one hop only.

    Cells with no alias pass through unchanged; an alias with a NULL canonical makes the
    cell NULL. Row count is unchanged.
    """
    table = unique_aliases(aliases, alias_col, canonical_col)
    joined = lookup_join(df, table, col, "_alias", "left")
    resolved = F.when(F.col("_alias").isNotNull(), F.col("_canonical")).otherwise(F.col(col))
    return joined.withColumn(col, resolved).drop("_alias", "_canonical")


def rare_value_rewrites(counts: DataFrame, col: str, weight_col: str, share: float = 0.001, sep: str = ",") -> DataFrame:
    """The rewrite of every distinct non-NULL cell of ``col`` with its rare values
    removed: columns ``_rw_cell`` and ``_rw_pruned`` (NULL when nothing is left).

    ``counts`` holds cells with a row weight (one row per distinct cell and its row
    count is the usual input). A value is rare when the weight of cells equal to it is
    below ``share`` of the total weight, NULL cells included.
    """
    per_mille = int(round(1 / share)) if share > 0 else 0
    cells = counts.groupBy(col).agg(F.sum(weight_col).alias("_cnt"))
    total = counts.agg(F.sum(weight_col)).first()[0] or 0
    flagged = cells.withColumn("_rare", F.col("_cnt") * F.lit(per_mille) < F.lit(total))
    present = flagged.filter(F.col(col).isNotNull()).select(F.col(col).alias("_rw_cell"))
    rare = flagged.filter(F.col(col).isNotNull() & F.col("_rare")).select(F.col(col).alias("_rare_value"))
    parts = present.select("_rw_cell", F.posexplode(F.split(F.col("_rw_cell"), sep, -1)).alias("_pos", "_part"))
    parts = parts.withColumn("_part", trim_blanks(F.col("_part")))
    kept = parts.join(rare, parts["_part"] == rare["_rare_value"], "left_anti")
    rebuilt = kept.groupBy("_rw_cell").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_pos", "_part"))), lambda x: x["_part"]), ", ").alias(
            "_rw_pruned"
        )
    )
    return present.join(rebuilt, "_rw_cell", "left")


def prune_rare_values(df: DataFrame, col: str, share: float = 0.001, sep: str = ",") -> DataFrame:
    """Removes rare values from (possibly comma-listed) cells.

    A value is rare when fewer than ``share`` of all rows (NULL cells included) hold it
    as their whole cell. Each non-NULL cell is split on ``sep``, parts are trimmed, parts
    equal to a rare value are removed and the rest joined with ', '. A cell left empty
    becomes NULL; parts never seen as whole cells are kept; no row is dropped.

    Work happens on the distinct cells: counts are pre-aggregated map-side and
    materialized, the rewrite table has one row per distinct cell, and it is joined back
    to the rows with a size-checked lookup join, so a dominant country never lands in one
    task.
    """
    counts = materialize(df.groupBy(col).agg(F.count(F.lit(1)).alias("_w")))
    rewrite = rare_value_rewrites(counts, col, "_w", share, sep)
    out = lookup_join(df, rewrite, col, "_rw_cell", "left")
    return out.withColumn(col, F.col("_rw_pruned")).drop("_rw_cell", "_rw_pruned")


def encode_by_dimension(
    df: DataFrame, col: str, dim: DataFrame, key_col: str = "country", id_col: str = "id", as_type: str = "double"
) -> DataFrame:
    """Replaces a name by its id in the dimension; no match gives NULL."""
    table = dim.select(F.col(key_col).alias("_key"), F.col(id_col).alias("_id")).dropDuplicates(["_key"])
    joined = lookup_join(df, table, col, "_key", "left")
    return joined.withColumn(col, F.col("_id").cast(as_type)).drop("_key", "_id")


def cell_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per distinct cell of ``col`` (``_src``, ``_w``), counted map-side and
    materialized, so the per-cell steps after it never rescan the rows."""
    return materialize(df.groupBy(F.col(col).alias("_src")).agg(F.count(F.lit(1)).alias("_w")), "country_cells")


def country_cell_mapping(
    counts: DataFrame, aliases: DataFrame, dim: DataFrame | None, share: float = 0.001, n_cells: int | None = None
) -> DataFrame:
    """One row per distinct non-NULL normalized cell of :func:`cell_counts`: ``_src``
    (the cell), ``_resolved`` (alias-resolved), ``_pruned`` (rare values removed) and,
    given a dimension, ``_cid`` (its id after lists become 'world' and sentinels NULL).

    Every step works on distinct cells, whose number bounds every table here, so the
    small joins broadcast without counting again.
    """
    n_cells = counts.count() if n_cells is None else n_cells
    resolved = resolve_aliases(counts.withColumn("_resolved", F.col("_src")), "_resolved", aliases)
    rewrite = rare_value_rewrites(resolved, "_resolved", "_w", share)
    pruned = lookup_join(resolved, rewrite, "_resolved", "_rw_cell", "left")
    pruned = pruned.withColumn("_pruned", F.col("_rw_pruned")).drop("_rw_cell", "_rw_pruned").filter(F.col("_src").isNotNull())
    if dim is None:
        return pruned.select("_src", "_resolved", "_pruned")
    final = pruned.withColumn("_cid", null_if_sentinel(collapse_multivalued(F.col("_pruned"))))
    encoded = encode_by_dimension(final, "_cid", dim)
    return encoded.select("_src", "_resolved", "_pruned", "_cid")


def encode_countries(df: DataFrame, col: str, aliases: DataFrame, dim: DataFrame, share: float = 0.001) -> DataFrame:
    """Country text to id: resolve aliases, prune rare values, collapse lists to 'world',
    sentinels to NULL, then look up the id (world and unknown names give NULL).
    ``col`` must already be normalized. All steps run on the distinct cells; the rows
    take one lookup join against the per-cell mapping, whose size is bounded by the
    number of distinct cells."""
    counts = cell_counts(df, col)
    n_cells = counts.count()
    mapping = country_cell_mapping(counts, aliases, dim, share, n_cells).select("_src", "_cid")
    joined = lookup_join(df, mapping, col, "_src", "left")
    return joined.withColumn(col, F.col("_cid")).drop("_src", "_cid")


def prune_countries(df: DataFrame, col: str, aliases: DataFrame, share: float = 0.001) -> DataFrame:
    """Normalized country cells alias-resolved and pruned of rare values, through the
    per-cell mapping (one lookup join on the rows)."""
    counts = cell_counts(df, col)
    n_cells = counts.count()
    mapping = country_cell_mapping(counts, aliases, None, share, n_cells).select("_src", "_pruned")
    joined = lookup_join(df, mapping, col, "_src", "left")
    return joined.withColumn(col, F.col("_pruned")).drop("_src", "_pruned")
