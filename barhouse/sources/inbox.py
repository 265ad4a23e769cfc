"""Track ingested landing files so that a job's cost scales with new data rather than the full history."""

import json
import uuid

from barhouse.sources.folders import FileInfo, Folder
from barhouse.sources.warehouse import Warehouse


class LandingFolder:
    """A snapshot of a landing folder and its ingestion state in a warehouse.

    ``files`` lists all files. ``new`` lists those added or modified since the last ingestion for the
    same ``purpose``. The listing is held in memory, as it is by Spark's own readers.
    """

    def __init__(self, warehouse: Warehouse, path: str, purpose: str):
        self.folder = Folder(warehouse.spark, path)
        self._notes = warehouse.root.child(
            f"absorbed/{purpose}-{uuid.uuid5(uuid.NAMESPACE_URL, self.folder.path)}"
        )
        manifests = map(self._notes.read_note, self._notes.names("*.json"))
        ingested_files = {
            FileInfo(*file) for manifest in manifests for file in json.loads(manifest)
        }
        self.files = self.folder.files()
        self.new = [file for file in self.files if file not in ingested_files]

    def mark_absorbed(self) -> None:
        """Mark the new files as ingested so that reruns skip them. Call only after all their data is stored."""
        if self.new:
            self._notes.publish_note(f"{uuid.uuid4().hex}.json", json.dumps(self.new))
