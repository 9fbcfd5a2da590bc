"""loadlens: smart-meter load-profile analytics on Spark DataFrames.

The package turns raw meter readings into clean daily load curves, clusters
the curves into usage groups, joins households with billing, income-tax and
weather context, builds labelled examples and trains and evaluates group
models with MLlib.  Every operator is a function from DataFrames to a
DataFrame; nothing is collected to the driver except model-sized state.

Sub-packages:

* ``sources``   - declared table schemas, CSV / JSON / Parquet readers and a
                  versioned table store that never deletes earlier output.
* ``functions`` - column expressions (exact half-even rounding, keys,
                  weekday, place names, vector distances).
* ``operators`` - the data work: profiles, exploration, preparation,
                  segments, households, context, examples, metrics, models,
                  anomaly detection, experiment catalogs, feature selection.
* ``plans``     - end-to-end jobs ``job(spark, tables_dir)`` that read the
                  stored tables and chain the operators.
* ``streaming`` - incremental day profiles over a stream of readings.
"""

__version__ = "0.1.0"
