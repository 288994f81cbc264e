"""High watermarks: the maximum timestamps a stream has seen, carried across micro-batches."""

from datetime import datetime

from paychron.sources.batch_table import BatchTable


class BatchClocks:
    """Persists high watermarks in batch metadata so a replayed batch uses the same values."""

    def __init__(self, metadata_table: BatchTable):
        self._notes = metadata_table
        self._last: tuple[int, dict] | None = None

    def before(self, batch_id: int) -> dict[str, datetime]:
        if self._last is not None and self._last[0] < batch_id:
            serialized = self._last[1]
        else:
            serialized = self._notes.last_note(before=batch_id).get("clocks", {})
        return {
            name: datetime.fromisoformat(value) for name, value in serialized.items()
        }

    def advance(
        self, batch_id: int, metadata: dict, **observed: datetime | None
    ) -> None:
        """Advance the high watermarks to the `observed` times and write them with `metadata`."""
        watermarks = self.before(batch_id)
        for name, timestamp in observed.items():
            if timestamp is not None:
                watermarks[name] = max(timestamp, watermarks.get(name, timestamp))
        serialized = {
            name: timestamp.isoformat() for name, timestamp in watermarks.items()
        }
        self._notes.write_note(metadata | {"clocks": serialized}, batch_id)
        self._last = batch_id, serialized
