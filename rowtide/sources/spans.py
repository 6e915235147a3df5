"""Split CDC files into batches by offset, regardless of file name or modification time."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple


class OffsetSpan(NamedTuple):
    """A file's unprocessed offset range. ``trimmed`` is set if the file also has lower offsets."""

    feed: str
    path: str
    size: int
    lowest: int
    highest: int
    trimmed: bool = False


def trim_spans(spans: Iterable[OffsetSpan], offset: int | None) -> list[OffsetSpan]:
    """Trim the spans to offsets greater than ``offset``, dropping any that become empty."""
    if offset is None:
        return list(spans)
    return [
        span if span.lowest > offset else span._replace(lowest=offset + 1, trimmed=True)
        for span in spans
        if span.highest > offset
    ]


def plan_offset_ranges(
    spans: Sequence[OffsetSpan], batch_bytes: int, end_offset: int
) -> list[tuple[int, int]]:
    """Return consecutive inclusive offset ranges up to ``end_offset``.

    The files that start in each range total roughly ``batch_bytes``.
    """
    starts, range_bytes = [], 0
    for span in sorted(spans, key=lambda span: span.lowest):
        if span.lowest > end_offset:
            break
        if not starts or (
            range_bytes + span.size > batch_bytes and span.lowest > starts[-1]
        ):
            starts.append(span.lowest)
            range_bytes = 0
        range_bytes += span.size
    return list(zip(starts, [start - 1 for start in starts[1:]] + [end_offset]))


def find_oversized_overlaps(
    spans: Iterable[OffsetSpan], batch_bytes: int
) -> list[list[OffsetSpan]]:
    """Find groups of overlapping spans within a feed whose total size exceeds ``batch_bytes``."""
    groups_by_feed = defaultdict(list)
    max_offsets = {}
    for span in sorted(spans, key=lambda span: span.lowest):
        if span.feed not in max_offsets or span.lowest > max_offsets[span.feed]:
            groups_by_feed[span.feed].append([])
        groups_by_feed[span.feed][-1].append(span)
        max_offsets[span.feed] = max(
            max_offsets.get(span.feed, span.highest), span.highest
        )
    return [
        group
        for feed_groups in groups_by_feed.values()
        for group in feed_groups
        if len(group) > 1 and sum(span.size for span in group) > batch_bytes
    ]
