"""Tests that boosting reads cached blocks in their stored dtype."""

import numpy as np

from taxaforge.learning.blocks import BlockedDatasets
from taxaforge.learning.boosting import GRADIENT_BOOSTING
from taxaforge.learning.scans import train_by_scans
from tests.test_large_fits import random_examples, make_trial


def test_histogram_scans_do_not_upcast_values(spark):
    def train(metadata, **params):
        trainer = GRADIENT_BOOSTING.train(metadata, **params)
        root_request = trainer.send((yield next(trainer)))
        itemsize_request = root_request._replace(
            measure=lambda values, *_: (values.itemsize,), merge=max
        )
        upcast_request = root_request._replace(update=None, only_compares=False)
        return (
            (yield itemsize_request),
            (yield root_request._replace(update=None)),
            (yield upcast_request),
        )

    with BlockedDatasets.of(random_examples(spark, 1000, 4)) as data:
        (fit,) = train_by_scans(data, [make_trial("gradient_boosting")], train, 1)
    itemsizes, narrow_histograms, upcast_histograms = fit.state
    assert itemsizes == (1,) and np.array_equal(narrow_histograms, upcast_histograms)
