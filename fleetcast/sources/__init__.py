"""Input tables: declared schemas and checked readers."""

from fleetcast.sources.schemas import SCHEMAS
from fleetcast.sources.tables import SchemaMismatch, Tables, check_schema, read_table

__all__ = ["SCHEMAS", "SchemaMismatch", "Tables", "check_schema", "read_table"]
