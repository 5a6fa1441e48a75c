"""Column expressions for UTC time, spherical geometry, solar position and JSON parsing.

All run in the JVM except the pandas UDF in ``json_cut``. Building an expression costs one Py4J call
per operator, so large expressions used in every streaming micro-batch are built once and cached.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value
