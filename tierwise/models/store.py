"""Model persistence, organized by product, segment and edition (model version)."""

from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame

from tierwise.functions.editions import edition_order
from tierwise.models.classifier import NODE_SCHEMA, Classifier, Node
from tierwise.models.settings import Boosting
from tierwise.runtime import create_literal_df
from tierwise.sources.files import CommittedBatch, CommitLog, Folder
from tierwise.sources.store import SnapshotStore, StoredTable

# Version of the node table's schema and semantics. Readers reject any other version.
NODE_FORMAT_VERSION = 1

_METADATA_FIELDS = ("features", "best_gains", "holdout_aucs", "train_aucs")


class SavedClassifier:
    """Storage for a single classifier. Partial, uncommitted writes are not visible to readers."""

    def __init__(self, folder: Folder):
        self._path = folder.path
        self._batches = CommitLog(folder)

    def exists(self) -> bool:
        return bool(self._batches.current())

    def save(self, classifier: Classifier, **notes: Any) -> None:
        """Write the nodes as one Parquet file, and commit it with the settings, the AUC curves and ``notes``."""
        folder = self._batches.new_folder()
        create_literal_df(folder.spark, classifier.nodes, NODE_SCHEMA).coalesce(
            1
        ).write.parquet(f"{folder.path}/nodes")
        metadata = {name: getattr(classifier, name) for name in _METADATA_FIELDS}
        settings = {
            "node_format": NODE_FORMAT_VERSION,
            "boosting": asdict(classifier.boosting),
        }
        self._batches.commit(folder, notes | metadata | settings, replace=True)

    def notes(self) -> dict[str, Any]:
        """Return the metadata saved with the classifier, or an empty dict if no classifier is saved."""
        return next((batch.notes for batch in self._batches.current()), {})

    def nodes(self) -> DataFrame:
        """Return the saved tree nodes as a DataFrame with ``NODE_SCHEMA``."""
        return _read_nodes(self._batch())

    def load(self) -> Classifier:
        batch = self._batch()
        nodes = sorted(Node(*row) for row in _read_nodes(batch).collect())
        metadata = {name: batch.notes[name] for name in _METADATA_FIELDS}
        return Classifier(
            nodes=nodes, boosting=Boosting(**batch.notes["boosting"]), **metadata
        )

    def _batch(self) -> CommittedBatch:
        for batch in self._batches.current():
            if batch.notes.get("node_format") != NODE_FORMAT_VERSION:
                raise ValueError(
                    f"The model at {self._path} is not in node format {NODE_FORMAT_VERSION}. Train a new edition."
                )
            return batch
        raise LookupError(f"No model is saved at {self._path}")


def _read_nodes(batch: CommittedBatch) -> DataFrame:
    return batch.folder.spark.read.schema(NODE_SCHEMA).parquet(
        f"{batch.folder.path}/nodes"
    )


class StoredModelVersion:
    """The artifacts stored for one model version."""

    def __init__(self, folder: Folder, edition: str):
        self.edition = edition
        self.classifier = SavedClassifier(folder / "classifier")
        self.screening = SavedClassifier(folder / "screening")
        self.backtest = StoredTable(folder.spark, f"{folder.path}/backtest")
        self.cutoffs = StoredTable(folder.spark, f"{folder.path}/cutoffs")
        self.scored = SnapshotStore(folder.spark, f"{folder.path}/scored")


@dataclass(frozen=True)
class ModelStore:
    """A directory of model versions, laid out as ``<product>/<segment>/<edition>``."""

    folder: Folder

    def edition(self, product: str, segment: str, edition: str) -> StoredModelVersion:
        return StoredModelVersion(self.folder / product / segment / edition, edition)

    def editions(self, product: str, segment: str) -> list[str]:
        """List the editions that have a saved classifier, in ascending version order."""
        names = (self.folder / product / segment).names()
        saved_editions = (
            name
            for name in names
            if self.edition(product, segment, name).classifier.exists()
        )
        return sorted(saved_editions, key=edition_order)

    def newest(self, product: str, segment: str) -> StoredModelVersion:
        editions = self.editions(product, segment)
        if not editions:
            raise LookupError(f"No edition of {product}/{segment} is saved.")
        return self.edition(product, segment, editions[-1])
