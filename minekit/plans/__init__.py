"""Ready-made jobs over a folder of Parquet tables.

Every job is a function ``(spark, data_dir, ...) -> DataFrame`` that reads
the tables it needs from ``data_dir`` (``<name>.parquet``), runs the
operators of :mod:`minekit.operators`, writes whatever it must keep
(outputs, quarantined lines, per-step state) below the session's
checkpoint folder, and returns its result as a DataFrame.

* :mod:`minekit.plans.feeds`     raw line feeds: matrix product, checkout
  itemsets, watch-history similarity, rating-export factorization.
* :mod:`minekit.plans.rentals`   the rating event log and its matrices.
* :mod:`minekit.plans.orders`    order tables: brand baskets, customer
  part sets and the customer-part matrices.
* :mod:`minekit.plans.documents` near-duplicate documents.
"""
