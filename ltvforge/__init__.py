"""ltvforge: customer lifetime value modelling on Spark.

The package turns a transaction table (or nested web-analytics events) into
point-in-time training and scoring tables, checks that the data can support
a model, trains and tunes MLlib models, evaluates them with ranking metrics
and scores customers in batch or from a stream.  Every step is a DataFrame
plan that Spark distributes; the driver only ever sees scalars, small
lookup tables and fitted models.

Layout:
    functions/  column expressions (dates, hashing splits, rounding, cleaning)
    sources/    readers, writers, SQL hook, lookup files, sample data
    operators/  point-in-time engine, data checks, ranking and metrics
    plans/      assembled jobs: training/scoring tables, evaluation, scoring runs
    ml/         preprocessing, feature selection, models, search, bundles
    streaming/  Structured Streaming flattening and scoring
"""

from ltvforge.spec import TransactionSpec, WindowSpec

__all__ = ["TransactionSpec", "WindowSpec"]
