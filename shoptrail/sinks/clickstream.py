"""Export typed visits and purchases as space-separated logs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws

from shoptrail.functions.times import format_utc
from shoptrail.sources.clickstream import PURCHASE_FIELDS, TIME_FORMAT, VISIT_FIELDS
from shoptrail.storage import Location, materialize


def export_clickstream(
    visits: DataFrame,
    purchases: DataFrame,
    visit_folder: str,
    purchase_folder: str,
    *,
    mode: str
) -> None:
    """Write visits and purchases to separate folders. The save ``mode`` ``overwrite`` replaces a previous export.

    The inputs may have been read from the export being replaced, so if either folder is non-empty, both outputs
    are materialized before anything is written.
    """
    folders = [str(visit_folder), str(purchase_folder)]
    if folders[0] == folders[1]:
        raise ValueError("visits and purchases need a folder each")
    logs = [
        df.select(
            concat_ws(" ", format_utc("happened_at", TIME_FORMAT), *fields).alias(
                "line"
            )
        )
        for df, fields in ((visits, VISIT_FIELDS), (purchases, PURCHASE_FIELDS))
    ]
    if any(Location(visits.sparkSession, folder).names() for folder in folders):
        logs = [materialize(lines) for lines in logs]
    for lines, folder in zip(logs, folders):
        lines.write.mode(mode).text(folder)
