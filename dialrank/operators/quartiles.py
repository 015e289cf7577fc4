"""Volume-weighted quartiles, which split a group by volume rather than by row count.

A row's position is the volume of the preceding rows plus half its own, as a share of the group
total. Positions up to and including 1/4 are in quartile 1, up to 2/4 in quartile 2, and so on. A
single row thus gets 2, and two rows of equal volume get 1 and 3. A row without positive volume is
unranked.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialrank.config import UNRANKED
from dialrank.functions.measures import clip_at_zero
from dialrank.operators.groups import with_running_totals
from dialrank.operators.joins import join_null_safe
from dialrank.sources.scratch import materialize

_PIECE_ROWS = 1 << 18
_THIS_ROW = "CURRENT ROW"
_LAST_ROW = "UNBOUNDED FOLLOWING"


class Ranking(NamedTuple):
    """A ranking definition: ascending by ``score`` and then ``tie_breaks``, weighted by ``volume``.

    Together the score and the tie-breakers must uniquely order the rows of a group.
    """

    name: str
    score: str
    tie_breaks: Sequence[str]
    volume: str

    @property
    def order(self) -> list[str]:
        return [self.score, *self.tie_breaks]

    @property
    def sort_key(self) -> str:
        return f"struct({', '.join(self.order)})"


def with_volume_position(
    df: DataFrame, group_cols: Sequence[str], ranking: Ranking
) -> DataFrame:
    """Add every row's ``volume_position`` and quartile."""
    weighted_df = df.withColumn("weight", clip_at_zero(ranking.volume))
    cumulative_df = with_running_totals(
        weighted_df, group_cols, ranking.order, ["weight"]
    )
    position = "if(weight > 0, (running_weight - weight / 2) / total_weight, NULL)"
    quartile = _quartile_sql(ranking, "running_weight", "total_weight")
    return cumulative_df.selectExpr(
        *df.columns, f"{position} AS volume_position", quartile
    )


def with_weighted_quartiles(
    df: DataFrame, group_cols: Sequence[str], rankings: Sequence[Ranking]
) -> DataFrame:
    """Add the exact quartile of each ranking.

    One row in ``_PIECE_ROWS`` is sampled by hash as a splitter. A group with multiple splitters is
    divided into range partitions of about that many rows, regardless of its size, score
    distribution or ties. Any other group is a single partition, shuffled once for all rankings.
    Each partition is sorted in one task and offset by the volume of the preceding partitions.
    """
    df = materialize(df)
    splitters_df = _sample_splitters(df, group_cols, rankings)
    if splitters_df.isEmpty():
        return _rank_whole_groups(df, group_cols, rankings)
    splitters_df = materialize(splitters_df)
    unsplit_df = _rank_whole_groups(
        join_null_safe(df, splitters_df, group_cols, "left_anti"), group_cols, rankings
    )
    return unsplit_df.unionByName(
        _rank_split_groups(df, splitters_df, group_cols, rankings)
    )


def _sample_splitters(
    df: DataFrame, group_cols: Sequence[str], rankings: Sequence[Ranking]
) -> DataFrame:
    """Return the groups with multiple splitters, and the splitters' sort keys for each ranking."""
    sampled_df = df.filter(
        f"xxhash64({', '.join(group_cols)}, {rankings[0].sort_key}) % {_PIECE_ROWS} = 0"
    )
    key_exprs = (
        F.expr(f"collect_list({r.sort_key}) AS {r.name}_keys") for r in rankings
    )
    return (
        sampled_df.groupBy(*group_cols)
        .agg(F.expr("count(*) AS n"), *key_exprs)
        .filter("n > 1")
        .drop("n")
    )


def _rank_whole_groups(
    df: DataFrame, group_cols: Sequence[str], rankings: Sequence[Ranking]
) -> DataFrame:
    quartile_exprs = (
        _quartile_sql(
            r,
            _cumulative_volume_sql(_THIS_ROW, r, group_cols),
            _cumulative_volume_sql(_LAST_ROW, r, group_cols),
        )
        for r in rankings
    )
    return df.selectExpr("*", *quartile_exprs)


def _rank_split_groups(
    df: DataFrame,
    splitters_df: DataFrame,
    group_cols: Sequence[str],
    rankings: Sequence[Ranking],
) -> DataFrame:
    """Rank the rows of the groups in ``splitters_df``, partitioning separately for each ranking."""
    partitions_df = materialize(
        _pieces(join_null_safe(df, splitters_df, group_cols), group_cols, rankings)
    )
    partition_exprs, quartile_exprs = [], []
    for ranking in rankings:
        name = ranking.name
        preceding = f"filter({name}_pieces, piece -> piece.end < {ranking.sort_key})"
        partition_exprs += [
            f"array_size({preceding}) AS {name}_piece",
            f"{_total_volume_sql(preceding)} AS {name}_before",
            f"{_total_volume_sql(f'{name}_pieces')} AS {name}_total",
        ]
        running_volume = _cumulative_volume_sql(
            _THIS_ROW, ranking, [*group_cols, f"{name}_piece"]
        )
        quartile_exprs.append(
            _quartile_sql(ranking, f"{name}_before + {running_volume}", f"{name}_total")
        )
    assigned_df = join_null_safe(df, partitions_df, group_cols).selectExpr(
        *df.columns, *partition_exprs
    )
    return assigned_df.selectExpr(*df.columns, *quartile_exprs)


def _pieces(
    df: DataFrame, group_cols: Sequence[str], rankings: Sequence[Ranking]
) -> DataFrame:
    """Return the partitions per group and ranking, with their ``weight`` and upper bound ``end``.

    The last partition has a null ``end``. Sort key types differ between rankings, so each ranking
    has its own upper bound column, which is null in the other rankings' rows.
    """
    ranking_structs = (
        f"struct('{r.name}' AS ranking, greatest({r.volume}, 0) AS weight)"
        for r in rankings
    )
    bound_exprs, partition_exprs = [], []
    for ranking in rankings:
        name = ranking.name
        matches_ranking = f"ranking = '{ranking.name}'"
        upper_bound = (
            f"array_min(filter({name}_keys, key -> key >= {ranking.sort_key}))"
        )
        partition_struct = (
            f"if({matches_ranking}, struct({name}_end AS end, weight), NULL)"
        )
        bound_exprs.append(
            F.expr(f"if({matches_ranking}, {upper_bound}, NULL) AS {name}_end")
        )
        partition_exprs.append(
            F.expr(f"collect_list({partition_struct}) AS {name}_pieces")
        )
    exploded_df = df.selectExpr("*", f"inline(array({', '.join(ranking_structs)}))")
    weights_df = exploded_df.groupBy(*group_cols, "ranking", *bound_exprs).agg(
        F.expr("sum(weight) AS weight")
    )
    return weights_df.groupBy(*group_cols).agg(*partition_exprs)


def _quartile_sql(ranking: Ranking, running_volume: str, total_volume: str) -> str:
    """Build SQL for ``ceil(4 * position)``, using integer arithmetic so boundaries are exact."""
    quartile = f"int((4 * (2 * ({running_volume}) - {ranking.volume}) - 1) div (2 * {total_volume})) + 1"
    return f"if({ranking.volume} > 0, {quartile}, {UNRANKED}) AS {ranking.name}"


def _cumulative_volume_sql(
    frame_end: str, ranking: Ranking, partition_cols: Sequence[str]
) -> str:
    window = (
        f"PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(ranking.order)}"
    )
    frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
    return f"sum(greatest({ranking.volume}, 0)) OVER ({window} {frame})"


def _total_volume_sql(partitions: str) -> str:
    return f"aggregate({partitions}, 0L, (total, piece) -> total + piece.weight)"
