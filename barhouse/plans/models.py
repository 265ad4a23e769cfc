"""Jobs that train models, store their parameters in warehouse tables, and predict from those tables."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.models import anomalies, prices, segments, volatility
from barhouse.scratch import materialize
from barhouse.sources.layout import Layout
from barhouse.sources.warehouse import BRONZE, SILVER, Warehouse

_WEIGHTS = dict.fromkeys(volatility.WEIGHT_COLUMNS, "double")

WARNING_QUALITY = Layout(
    "warning_quality",
    {"days": "bigint", "area_under_roc": "double", "mean_squared_error": "double"},
)


@dataclass(frozen=True)
class Model:
    """A model defined by its source and parameter tables and three DataFrame transformations.

    source: the layer that provides the training data.
    prepare: builds examples from the source rows.
    fit: trains on examples and returns the rows of the ``parameters`` table.
    apply: generates predictions from examples and parameters.
    """

    source: Layout
    parameters: Layout
    prepare: Callable[[DataFrame], DataFrame]
    fit: Callable[[DataFrame], DataFrame]
    apply: Callable[[DataFrame, DataFrame], DataFrame]

    def train(self, warehouse: Warehouse, examples: DataFrame | None = None) -> None:
        """Fit on ``examples`` (by default, the full source table) and overwrite the stored parameters."""
        warehouse.open(self.parameters).replace(
            self.fit(self._examples(warehouse, examples))
        )

    def predict(
        self, warehouse: Warehouse, examples: DataFrame | None = None
    ) -> DataFrame:
        """Generate predictions for ``examples`` (by default, the full source table) using the stored parameters."""
        if not warehouse.has(self.parameters):
            raise ValueError(
                f"{warehouse.root.path} has no {self.parameters.name} yet; train the model first"
            )
        return self.apply(
            self._examples(warehouse, examples), warehouse.read(self.parameters)
        )

    def backtest(
        self, warehouse: Warehouse, silver: DataFrame, holdout_start: date
    ) -> DataFrame:
        """Train a daily forecast on dates before ``holdout_start`` and predict on the remaining holdout set."""
        examples = materialize(self.prepare(silver))
        is_held_out = F.col("trade_date") >= F.lit(holdout_start)
        self.train(warehouse, examples.filter(~is_held_out))
        return self.predict(warehouse, examples.filter(is_held_out))

    def _examples(self, warehouse: Warehouse, examples: DataFrame | None) -> DataFrame:
        return (
            self.prepare(warehouse.read(self.source)) if examples is None else examples
        )


VOLATILITY_MODEL = Model(
    source=SILVER,
    parameters=Layout("volatility_model", _WEIGHTS),
    prepare=volatility.examples,
    fit=volatility.fit_forecast,
    apply=volatility.forecast,
)
WARNING_MODEL = Model(
    source=SILVER,
    parameters=Layout("warning_model", _WEIGHTS),
    prepare=volatility.examples,
    fit=volatility.fit_warning,
    apply=volatility.warn,
)
PRICE_MODEL = Model(
    source=SILVER,
    parameters=Layout(
        "price_model",
        {"series": "string", "days": "bigint", "momentum": "double", "width": "double"},
    ),
    prepare=prices.examples,
    fit=prices.fit,
    apply=prices.forecast,
)
SEGMENT_MODEL = Model(
    source=SILVER,
    parameters=Layout("segment_centres", segments.CENTROID_SCHEMA),
    prepare=lambda silver: materialize(segments.compute_series_features(silver)),
    fit=segments.fit,
    apply=segments.assign,
)
ANOMALY_MODEL = Model(
    source=BRONZE,
    parameters=Layout("bar_profiles", anomalies.PROFILE_SCHEMA),
    prepare=anomalies.features,
    fit=anomalies.fit,
    apply=anomalies.score,
)

MODELS = {
    "volatility": VOLATILITY_MODEL,
    "warnings": WARNING_MODEL,
    "prices": PRICE_MODEL,
    "segments": SEGMENT_MODEL,
    "anomalies": ANOMALY_MODEL,
}
