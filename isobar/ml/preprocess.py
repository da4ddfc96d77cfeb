"""The fitted feature preparation as a Spark ML estimator.

``DailyFeatures`` learns, on the rows it is fitted on (training rows), which
covariates a model may use and the indicator vocabulary; the fitted
``DailyFeaturesModel`` builds the daily feature matrix from current rows.
Both persist with Spark ML's own reader and writer, so the fitted choices
travel with a pipeline instead of being refitted at scoring time.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from isobar.ml import features as MF


class _SpecParams(Params):
    spec = Param(Params._dummy(), "spec", "fitted feature choices as JSON", typeConverter=TypeConverters.toString)
    fill_gaps = Param(Params._dummy(), "fill_gaps", "fill covariate gaps from earlier rows",
                      typeConverter=TypeConverters.toBoolean)

    def __init__(self):
        super().__init__()
        self._setDefault(spec="", fill_gaps=True)


class DailyFeatures(Estimator, _SpecParams, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator of the daily feature preparation (covariate pruning and indicators)."""

    @keyword_only
    def __init__(self, fill_gaps: bool = True):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "DailyFeaturesModel":
        spec = MF.fit_spec(dataset)
        model = DailyFeaturesModel(spec=json.dumps(spec.to_json()))
        return model._set(fill_gaps=self.getOrDefault(self.fill_gaps))


class DailyFeaturesModel(Model, _SpecParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted feature preparation: builds the daily feature matrix."""

    @keyword_only
    def __init__(self, spec: str = "", fill_gaps: bool = True):
        super().__init__()
        self._set(**self._input_kwargs)

    def feature_spec(self) -> MF.FeatureSpec:
        return MF.FeatureSpec.from_json(json.loads(self.getOrDefault(self.spec)))

    def feature_names(self) -> list[str]:
        return MF.feature_names(self.feature_spec())

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return MF.build_matrix(dataset, self.feature_spec(), fill_gaps=self.getOrDefault(self.fill_gaps))
