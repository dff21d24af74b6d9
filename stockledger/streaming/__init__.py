"""Structured Streaming jobs over the daily extract files and the movement feed.

Each job reads its source with ``readStream`` and processes micro-batches in
``foreachBatch``.  Batch outputs are written under the batch id (overwritten
if Spark replays the batch after a failure) and the stream's checkpoint in
the shared workspace records progress, so a stopped job restarts where it
left off without losing or double counting rows.
"""

from stockledger.streaming.movements import stock_movement_daily_stream
from stockledger.streaming.receiving import late_receipt_alert_stream, receiving_stream_load

__all__ = ["late_receipt_alert_stream", "receiving_stream_load", "stock_movement_daily_stream"]
