"""Find folders referenced only by superseded versions. Deletion is left to the operator."""

from pyspark.sql import SparkSession

from tillhouse.sources.filesystem import FileSystem, escape_glob
from tillhouse.warehouse.folders import NumberedFolders

# Live tables write each batch's temporary data to a numbered subfolder of this folder.
WORK_FOLDER = "work"


def find_obsolete_folders(
    spark: SparkSession, location: str, keep: int = 2
) -> list[str]:
    """List folders not referenced by the latest ``keep`` versions. Restarts require two versions.

    ``location`` may be a warehouse, a live table, a model or an export. Bronze tables and delivered
    change feeds are append-only, so their folders are never listed.
    """
    fs = FileSystem(spark, location)
    root = escape_glob(fs.qualify(location))
    obsolete = sorted(fs.matches(f"{root}/{WORK_FOLDER}/[0-9]*"))[:-keep]
    for table in NumberedFolders.below(spark, location):
        retained = range(table.count())[-keep:]
        summaries = [table.summary(version) for version in retained]
        if {"layers", "tables"} & summaries[-1].keys():
            in_use = {
                f"{table.root}/{layer}"
                for summary in summaries
                for layer in summary.get("layers", ())
            }
            obsolete += [
                path
                for path in table.parts_before(retained.start)
                if path not in in_use
            ]
    return obsolete
