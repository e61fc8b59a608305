"""Arrow schemas for functions that pass record batches."""

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow form of a Spark schema string; needs a session, so call it outside of tasks."""
    return to_arrow_schema(StructType.fromDDL(ddl))
