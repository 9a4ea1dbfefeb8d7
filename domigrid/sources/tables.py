"""Schemas and readers for the input tables, each stored as one Parquet file or folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from domigrid.functions.shapes import POINT_TYPE, SHAPE_TYPE
from domigrid.sources.files import list_files, glob_paths

FILES_PER_BATCH = 1000

SCHEMAS = {
    "address_points": f"""gid bigint, cvegeo string, tipovial string, nomvial string,
        numext string, nomasen string, cp string, geom {POINT_TYPE}, surveyed_at timestamp""",
    "postal_polygons": f"gid bigint, cp string, geom {SHAPE_TYPE}",
    "states": f"gid bigint, cve_ent string, nomgeo string, geom {SHAPE_TYPE}",
    "municipalities": f"""gid bigint, cvegeo string, cve_ent string, nomgeo string,
        geom {SHAPE_TYPE}""",
    "jurisdictions": "osm_id bigint, parent_id bigint, isolabel_ext string, name string",
    "jurisdiction_shapes": f"osm_id bigint, isolabel_ext string, geom {SHAPE_TYPE}",
    "address_csv": "line_id bigint, file_name string, line_no bigint, line string",
    "open_addresses": """id string, geometry binary,
        bbox struct<xmin:float,xmax:float,ymin:float,ymax:float>, country string, postcode string,
        street string, number string, unit string, address_levels array<struct<value:string>>,
        postal_city string, version int,
        sources array<struct<property:string,dataset:string,record_id:string,confidence:double>>,
        theme string, type string""",
    "geometry_texts": "text_id bigint, notation string, body string",
    "address_archives": "file_name string, received_at timestamp, content binary",
    "shape_files": "path string, received_at timestamp, content binary",
    "boundary_archives": "file_name string, content binary",
}


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan by its first column if it has fewer partitions than the cluster has cores.

    Intended for scans followed by expensive per-row work. A scan with enough partitions is not
    shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, df.columns[0])
        if df.rdd.getNumPartitions() < cores
        else df
    )


@dataclass(frozen=True)
class Inputs:
    """Reader for the input tables, each stored in ``data_dir`` as ``<name>.parquet``."""

    spark: SparkSession
    data_dir: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def spread(self, name: str) -> DataFrame:
        """Read a table into at least as many partitions as the cluster has cores."""
        return spread(self.read(name))

    def files(self, name: str) -> DataFrame:
        """List the files in subfolder ``name`` if it exists; otherwise read table ``name``."""
        folder = f"{self.data_dir}/{name}"
        if glob_paths(self.spark, folder):
            return list_files(self.spark, folder)
        return self.spread(name)

    def stream(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read a table as a stream of incoming Parquet files."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        # The streaming file source accepts a single file only through a glob pattern.
        pattern = f"{self.data_dir}/{{{name}.parquet}}"
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
