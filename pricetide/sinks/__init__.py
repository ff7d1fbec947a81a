"""Writers for the stored layers and the published feeds."""

from pricetide.sinks.files import (
    read_daily_partitions,
    write_daily_partitions,
    write_json_array,
    write_json_records,
    write_summary_csv,
)

__all__ = [
    "read_daily_partitions",
    "write_daily_partitions",
    "write_json_array",
    "write_json_records",
    "write_summary_csv",
]
