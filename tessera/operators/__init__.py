"""Table operators: DataFrame in, DataFrame out."""

from tessera.operators.aggregate import (
    agg_expr,
    duplicated,
    factorize,
    groupby_aggregate,
    groupby_transform,
    is_unique,
    level_aggregate,
    unique,
    value_counts,
)
from tessera.operators.binning import (
    bar_scale,
    cut_edges,
    cut_equal_width,
    cut_quantiles,
    equal_width_edges,
    interval_labels,
    quantile_edges,
)
from tessera.operators.changes import changed_columns, row_changes
from tessera.operators.concat import concat_relabel, concat_rows
from tessera.operators.convert import astype, to_datetime, to_numeric, to_timedelta_micros
from tessera.operators.integrity import audit_reference
from tessera.operators.joins import (
    align,
    aligned_arithmetic,
    concat_columns,
    merge,
    reindex,
    sized_broadcast,
)
from tessera.operators.labels import (
    cross_section,
    get_by_label,
    reset_index,
    row_position,
    set_axis,
    slice_labels,
    take_labels,
    take_positions,
)
from tessera.operators.latest import latest_per_key
from tessera.operators.missing import dropna, fill_directional, fillna, isna, notna
from tessera.operators.pairs import pair_counts
from tessera.operators.profile import column_bytes, missing_counts, table_info, table_shape
from tessera.operators.reshape import melt, pivot, pivot_table, stack, transpose, unstack
from tessera.operators.timeseries import (
    asfreq,
    date_range,
    expanding_sum,
    freq_micros,
    grid,
    resample,
    rolling_rows,
    rolling_time,
    shift_dates,
    shift_rows,
)

__all__ = [name for name in dir() if not name.startswith("_")]
