"""shelfwise: classify tabular and text records with Spark DataFrames.

Two jobs are built from small, composable pieces:

* an income classifier over comma-separated census records, and
* a book-category classifier over item snapshots, chapter keyword lines, a word
  corpus export and LIBSVM presence vectors.

``functions`` holds Column -> Column expressions, ``sources`` parses raw text
lines and writes text outputs, ``operators`` holds DataFrame -> DataFrame
steps, ``plans`` wires them into whole jobs, and ``streaming`` runs the
incremental variants with Structured Streaming.
"""

__version__ = "0.1.0"
