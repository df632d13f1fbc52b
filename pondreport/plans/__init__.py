"""End-to-end jobs over a folder of sheet exports.

Each job function takes ``(spark, data_dir, **parameters)``, where
``data_dir`` holds ``pond_log``, ``sales_details`` and ``customer_list``
exports, and returns a DataFrame.
"""
