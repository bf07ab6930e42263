"""tessera: labelled-table operations as plain functions over Spark DataFrames.

Every operator takes DataFrames and returns DataFrames, so calls chain with
``DataFrame.transform``. Row order and row labels are never implicit: an
operator that depends on order takes ``order_by``, and labels are ordinary
columns named by ``index``. Missing values are SQL NULL; a floating NaN counts
as missing wherever an operator tests for missing values.
"""

__version__ = "0.1.0"
