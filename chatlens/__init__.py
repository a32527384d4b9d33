"""chatlens: Spark-native cleaning and analysis of group-chat bot logs.

The package turns raw, multi-line bot logs into a clean message table and
builds keyword, emoticon, activity and graph reports on top of it. Every
operator is a plain ``DataFrame -> DataFrame`` or ``Column -> Column``
function made of Spark built-ins, so the work stays distributed and inside
Catalyst's optimizer.

Sub-packages:

* ``sources``   -- readers and writers for logs, exports and word lists.
* ``functions`` -- column expressions: log grammar, markup scrubbing, faces.
* ``operators`` -- DataFrame operators: dedupe, parse, stitch, segment, count.
* ``plans``     -- whole jobs that read a data folder and return a result.
* ``streaming`` -- Structured Streaming versions of the cleaning and counts.
"""

__version__ = "0.1.0"
