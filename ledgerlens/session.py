"""Session helpers: recommended settings and shipping this package to executors."""

from __future__ import annotations

import hashlib
import os
import zipfile

from pyspark.sql import SparkSession

from ledgerlens.plans.storage import shared_dir

# Settings the plans are designed for: adaptive execution (runtime partition
# coalescing, skew-join splitting, broadcast of sides measured small), UTC
# session time, Arrow for the few Python steps, and partition-wise overwrite.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Keep small shuffles spread over several tasks: JSON parsing and regex
    # matching are CPU-bound even when their input is a few megabytes.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))
_shipped: set[str] = set()


def configure(spark: SparkSession) -> SparkSession:
    for k, v in RECOMMENDED.items():
        spark.conf.set(k, v)
    return spark


def ship_package(spark: SparkSession) -> str:
    """Zip this package into the shared folder (once per content version) and add it to every executor.

    When the shared folder is not a mounted file system (for example an
    object store), nothing is shipped: submit the package with ``--py-files``.
    """
    base_dir = shared_dir(spark)
    if "://" in base_dir and not base_dir.startswith("file:"):
        return ""
    files = []
    for root, _, names in os.walk(_PACKAGE_DIR):
        for n in sorted(names):
            if n.endswith((".py", ".sql")):
                files.append(os.path.join(root, n))
    digest = hashlib.sha1()
    for p in sorted(files):
        with open(p, "rb") as f:
            digest.update(p.encode() + f.read())
    target_dir = os.path.join(base_dir.removeprefix("file:"), "ledgerlens", "pkg")
    target = os.path.join(target_dir, f"ledgerlens-{digest.hexdigest()[:12]}.zip")
    if target in _shipped:
        return target
    if not os.path.exists(target):
        os.makedirs(target_dir, exist_ok=True)
        tmp = f"{target}.{os.getpid()}.part"
        with zipfile.ZipFile(tmp, "w", zipfile.ZIP_DEFLATED) as z:
            base = os.path.dirname(_PACKAGE_DIR)
            for p in files:
                z.write(p, os.path.relpath(p, base))
        os.replace(tmp, target)
    spark.sparkContext.addPyFile(target)
    _shipped.add(target)
    return target
