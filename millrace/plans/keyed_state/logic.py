"""Example stateful logic with timers for use with ``process_batched``."""

from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.functions.times import to_micros
from millrace.operators.batch_logic import KeyedRows, Rows, TwoInputBatchLogic


class AwaitOrder(TwoInputBatchLogic):
    """Match each link (second input) with a recent record of its order (first input).

    An unmatched link is buffered until the next order record arrives or the timeout expires.
    """

    output_schema = "line_id bigint, status string, record_id bigint, order_name string, emitted_at timestamp"

    def __init__(self, timeout: timedelta):
        self._patience = to_micros(timeout)

    def on_first(
        self, rows: KeyedRows, own_idx: np.ndarray, other_idx: np.ndarray
    ) -> None:
        latest_idx = own_idx[np.diff(rows.stops[own_idx], append=-1) != 0]
        rows.hold(latest_idx, rows.times[latest_idx] + self._patience)

    def on_second(
        self, rows: KeyedRows, own_idx: np.ndarray, other_idx: np.ndarray
    ) -> None:
        order_idx = np.r_[-1, other_idx, len(rows)]
        n_before = np.searchsorted(other_idx, own_idx)
        prev_idx = order_idx[n_before]
        next_idx = order_idx[n_before + 1]
        is_known = self._serves(rows, prev_idx, own_idx)
        is_matched = is_known | self._serves(rows, next_idx, own_idx)
        link_idx = own_idx[is_matched]
        match_idx = np.where(is_known, prev_idx, next_idx)[is_matched]
        rows.emit(
            link_idx,
            line_id=rows["id"].take(link_idx),
            status=pc.if_else(is_known[is_matched], "known", "waited"),
            record_id=rows["id"].take(match_idx),
            order_name=rows["order_name"].take(match_idx),
            emitted_at=np.maximum(rows.times[link_idx], rows.times[match_idx]),
        )
        unmatched_idx = own_idx[~is_matched]
        rows.hold(unmatched_idx, rows.times[unmatched_idx] + self._patience)

    def on_timers(self, expired: Rows) -> None:
        _, link_idx = self.sides(expired)
        status = pa.repeat("timeout", len(link_idx))
        expired.emit(
            link_idx,
            line_id=expired["id"].take(link_idx),
            status=status,
            emitted_at=expired.times[link_idx],
        )

    def _serves(
        self, rows: KeyedRows, order_idx: np.ndarray, link_idx: np.ndarray
    ) -> np.ndarray:
        is_same_order = (rows.starts[link_idx] <= order_idx) & (
            order_idx < rows.stops[link_idx]
        )
        time_diff = np.abs(
            rows.times.take(order_idx, mode="clip") - rows.times[link_idx]
        )
        return is_same_order & (time_diff < self._patience)
