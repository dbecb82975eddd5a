"""Versioned storage for scorers and blenders, keyed by model name."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from typing import TypeVar
from uuid import uuid4

from pyspark.sql import SparkSession

from riskloom.concurrency import run_concurrently
from riskloom.models.search import FULL_SEARCH, SearchBudget
from riskloom.scoring.scorer import Scorer
from riskloom.sources.inputs import Inputs
from riskloom.storage.journal import CommitLog

log = logging.getLogger(__name__)

AnyScorer = TypeVar("AnyScorer", bound=Scorer)


def _build_provenance(
    scorer_cls: type[Scorer], inputs: Inputs, budget: SearchBudget
) -> dict:
    return {
        "budget": repr(budget),
        "inputs": {table: inputs.checksum(table) for table in scorer_cls.tables},
    }


class ModelStore:
    """Saves each model as a new version, which is committed only once it is fully written.

    An interrupted run therefore never exposes a partial model, and retraining does not affect running scoring jobs.
    """

    def __init__(self, spark: SparkSession, root_dir: str):
        self.spark = spark
        self.folder = root_dir
        self._loaded: dict[type[Scorer], Scorer] = {}

    def has(self, name: str) -> bool:
        """Return whether the named model has a committed version."""
        return CommitLog(self.spark, f"{self.folder}/{name}").latest is not None

    def current(self, name: str) -> dict:
        """Return the model's latest commit record, containing its ``version`` and provenance."""
        record = CommitLog(self.spark, f"{self.folder}/{name}").latest
        if record is None:
            raise FileNotFoundError(f"{self.folder} has no saved model named {name}")
        return record

    def locate(self, name: str, version: str | None = None) -> str:
        """Return the directory of the given model version, defaulting to the current version."""
        latest_commit = self.current(name)
        return f"{self.folder}/{name}/{version or latest_commit['version']}"

    @contextmanager
    def saving(self, name: str, provenance: dict | None = None) -> Iterator[str]:
        """Yield a new version directory to write a model to, and commit it with ``provenance`` if the block succeeds."""
        version = uuid4().hex
        yield f"{self.folder}/{name}/{version}"
        CommitLog(self.spark, f"{self.folder}/{name}").record(
            {"version": version} | (provenance or {})
        )

    def is_up_to_date(
        self, scorer_cls: type[Scorer], inputs: Inputs, budget: SearchBudget
    ) -> bool:
        """Return whether the scorer is saved and was trained with the same input checksums and search budget."""
        return (
            self.has(scorer_cls.name)
            and _build_provenance(scorer_cls, inputs, budget).items()
            <= self.current(scorer_cls.name).items()
        )

    def load(
        self, scorer_cls: type[AnyScorer], version: str | None = None
    ) -> AnyScorer:
        """Load a saved scorer. Versions are immutable, so the last one loaded is cached for each scorer class."""
        model_dir = self.locate(scorer_cls.name, version)
        if (
            scorer_cls not in self._loaded
            or self._loaded[scorer_cls].folder != model_dir
        ):
            self._loaded[scorer_cls] = scorer_cls(self.spark, model_dir)
        return self._loaded[scorer_cls]

    def train(
        self,
        scorer_cls: type[AnyScorer],
        inputs: Inputs,
        budget: SearchBudget = FULL_SEARCH,
    ) -> AnyScorer:
        """Train one scorer, save it under its name, and return the reloaded instance. Other models are unaffected."""
        log.info("training the %s scorer", scorer_cls.name)
        provenance = {}
        with self.saving(scorer_cls.name, provenance) as model_dir:
            run_concurrently(
                self.spark,
                lambda: scorer_cls.train(inputs, model_dir, budget),
                lambda: provenance.update(
                    _build_provenance(scorer_cls, inputs, budget)
                ),
            )
        return self.load(scorer_cls)


def get_scorer_version(scorer: Scorer) -> str:
    """Return the version that the scorer was loaded from."""
    return scorer.folder.rpartition("/")[2]
