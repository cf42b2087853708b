"""Run all streaming jobs against a landing directory that continuously receives raw files."""

from pyspark.sql.streaming import StreamingQuery

from campaignmart.sources.raw import RawTables
from campaignmart.sources.warehouse import Warehouse
from campaignmart.streaming import gift_table, intake
from campaignmart.streaming.files import start, read_table_stream


def start_streams(
    raw: RawTables,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    max_files_per_batch: int | None = None,
) -> list[StreamingQuery]:
    """Start or resume the queries. The raw gifts and any delete log must be directories from the first run onward.

    Queries poll for new files every `trigger_interval` (e.g. "5 minutes"). Without one, they process all available
    files and stop. Checkpoints are stored in the warehouse, alongside the tables they belong to.
    """
    gifts = changes = read_table_stream(
        raw.spark, "gift_bronze", raw.path("gift_bronze"), max_files_per_batch
    )
    if raw.has("delete_lookup"):
        deletes = read_table_stream(
            raw.spark, "delete_lookup", raw.path("delete_lookup"), max_files_per_batch
        )
        changes = gift_table.with_tombstones(gifts, deletes)
    table = gift_table.streamed_gifts(warehouse)
    downstream_handlers = (
        gift_table.make_donor_handler(
            table, gift_table.get_donor_totals_table(warehouse)
        ),
        gift_table.make_weekly_returns_handler(
            gift_table.get_weekly_returns_table(warehouse)
        ),
    )
    writers = {
        "gifts": gift_table.build_upsert_writer(changes, table, *downstream_handlers),
        "deliveries": intake.count_deliveries(gifts, intake.delivery_counts(warehouse)),
        "unlisted_codes": intake.monitor_unlisted_codes(
            gifts, raw.mail_plan(), intake.unlisted_codes(warehouse)
        ),
    }
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    checkpoint_root = warehouse.root / "control" / "stream_checkpoints"
    return [
        start(raw.spark, writer.trigger(**trigger), str(checkpoint_root / name))
        for name, writer in writers.items()
    ]
