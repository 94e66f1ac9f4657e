"""Publish the tables in an output folder as views in a Spark catalog database.

Each view points to its table's latest committed version. Registered databases are recorded in the folder, so every
subsequent write refreshes the views. Dropping a view does not delete any data.
"""

import re

from cohortlens.storage.filesystem import Location

# A path of the form ``catalog:<database>`` refers to a Spark catalog database instead of a folder.
CATALOG_PREFIX = "catalog:"

# View property that stores the folder of the underlying table.
FOLDER_PROPERTY = "cohortlens.folder"

_DATABASE_REGISTRY_DIR = "_published"


def register_output_folder(folder: Location, database: str) -> None:
    """Register ``folder`` so that every table subsequently written to it is published in ``database``."""
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(
            f"A database name may have only letters, digits and underscores, unlike {database!r}."
        )
    marker = folder / _DATABASE_REGISTRY_DIR / database / "_REGISTERED"
    if not marker.exists():
        marker.write_text("")


def get_published_databases(table: Location) -> list[str]:
    """Return the databases in which the table at this location is published."""
    return (table.parent / _DATABASE_REGISTRY_DIR).names()


def create_or_alter_view(table: Location, database: str, query: str) -> None:
    """Create the table's view, or atomically update its query if it already exists."""
    spark = table.spark
    view = f"`{database}`.{quoted(table.name)}"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION ?",
        [(table.parent / _DATABASE_REGISTRY_DIR / database).uri()],
    )
    if not spark.catalog.tableExists(view):
        spark.sql(f"CREATE VIEW IF NOT EXISTS {view} AS {query}")
    spark.sql(f"ALTER VIEW {view} AS {query}")
    spark.sql(
        f"ALTER VIEW {view} SET TBLPROPERTIES ('{FOLDER_PROPERTY}' = ?)", [table.uri()]
    )


def quoted(name: str) -> str:
    """Quote a name or path as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
