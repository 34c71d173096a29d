"""Where stage tables, models and stream checkpoints are written.

Output lives under the shared folder the cluster names in
``spark.checkpoint.dir``; the same folder also receives RDD checkpoints that
cut long lineages.  A session may name another shared folder for outputs with
``spark.tillsight.workspace``.  Only a local session without that setting gets a private
scratch folder, which is what tests and laptops use.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def _root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    chosen = spark.conf.get("spark.tillsight.workspace", None)
    if chosen:
        return chosen.rstrip("/")
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = id(sc)
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="tillsight-")
        sc.setCheckpointDir(_LOCAL_ROOTS[key])
    return _LOCAL_ROOTS[key]


def workspace_path(spark: SparkSession, *parts: str) -> str:
    """Path of a stage table or model under the shared workspace."""
    return "/".join([_root(spark), "tillsight", *parts])


# Version of the stage-table layout; a new layout never reads folders written by an older one.
LAYOUT_VERSION = 5


def run_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Workspace path of an output derived from the tables in ``data_dir``.

    Outputs of different inputs never overwrite each other, and a rerun on the
    same input finds its own earlier output (which restarts rely on).  Changed
    invoice lines count as another input.
    """
    import hashlib

    tag = hashlib.md5(f"{data_dir.rstrip('/')} {input_fingerprint(spark, data_dir)}".encode()).hexdigest()[:12]
    return workspace_path(spark, f"v{LAYOUT_VERSION}", f"run-{tag}", *parts)


def input_fingerprint(spark: SparkSession, data_dir: str, table: str = "invoice_lines") -> str:
    """Hash of a table's files (names, sizes, modification times): changes whenever the input does."""
    import hashlib

    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{table}.parquet")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return ""
    parts = []
    it = fs.listFiles(path, True)
    while it.hasNext():
        st = it.next()
        parts.append(f"{st.getPath().getName()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.md5("|".join(sorted(parts)).encode()).hexdigest()[:16]
