"""Query plans: one function per report or job, each taking ``(spark, data_dir)``.

``data_dir`` is the folder holding the raw extracts (``pos_sales``,
``store_master``, ``promo_periods``).  Each function returns a lazy DataFrame;
callers decide whether to show, collect or write it.  Where a result can be
stated exactly in SQL, a ``.sql`` file with the query's name sits beside the
module and gives the same rows over the raw tables.
"""
