"""Operators that prepare text collections as training data.

Every operator takes and returns DataFrames. Intermediate tables go to new
folders under the session's ``spark.checkpoint.dir``. Nothing else in the
library depends on this subpackage.
"""
