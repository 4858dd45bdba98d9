"""Entry points that run the library's jobs and reports against a directory of input tables.

Every public function in this package's modules takes `(spark, data_dir)` and returns a DataFrame. Plans that
write tables or run streams use a new lake in the cluster's shared scratch space and return the results read
back from it. To persist those tables across runs, call the underlying job with your own `Lake`.
"""
