"""DataFrame -> DataFrame building blocks."""

from tallyspark.operators.aggregate import (
    count_by,
    latest_mean,
    mean_by,
    merge_counts,
    merge_means,
    partial_mean,
    partial_mean_columns,
)
from tallyspark.operators.shaping import (
    cap_partitions,
    drop_header_rows,
    drop_missing,
    drop_unparsed,
    explode_tokens,
    project,
    replace_value,
    select_positions,
    sort_by_key,
)
from tallyspark.operators.topk import top_k, top_k_ascending, top_k_per_group

__all__ = [
    "count_by",
    "latest_mean",
    "mean_by",
    "merge_counts",
    "merge_means",
    "partial_mean",
    "partial_mean_columns",
    "cap_partitions",
    "drop_header_rows",
    "drop_missing",
    "drop_unparsed",
    "explode_tokens",
    "project",
    "replace_value",
    "select_positions",
    "sort_by_key",
    "top_k",
    "top_k_ascending",
    "top_k_per_group",
]
