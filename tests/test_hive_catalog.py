"""The catalog lifecycle and write modes under a Hive metastore, in a separate process.

A session's catalog implementation is fixed for its JVM, so the checks run in a
child Python process with Hive support and an embedded metastore in a fresh
scratch folder.
"""

from __future__ import annotations

import json
import os
import subprocess
import sys
import tempfile

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = r'''
import json, os, sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
here = os.getcwd()
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.warehouse.dir", here + "/warehouse")
         .config("spark.hadoop.javax.jdo.option.ConnectionURL",
                 "jdbc:derby:;databaseName=" + here + "/metastore_db;create=true")
         .config("spark.driver.extraJavaOptions", "-Dderby.system.home=" + here)
         .enableHiveSupport().getOrCreate())
spark.sparkContext.setLogLevel("ERROR")
from tablewright import (create_database, create_located_database, database_exists, database_info,
                         describe_table, drop_database, drop_table, partition_columns, read_table, save,
                         scratch_database, table_exists)
out = {"catalog": spark.conf.get("spark.sql.catalogImplementation")}
db = create_located_database(spark, "hive", root=here + "/databases")
rows = lambda data: spark.createDataFrame(data, "id int, p string")
contents = lambda: sorted(tuple(r) for r in read_table(spark, db, "t").collect())
for preset in ("static", "dynamic"):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", preset)
    save(rows([(1, "a"), (2, "b")]), db, "t", partition_cols=["p"])
    save(rows([(3, "b")]), db, "t", mode="overwrite_partitions")
    out[preset + "_partitions"] = contents()
    save(rows([(4, "c")]), db, "t", mode="overwrite")
    out[preset + "_overwrite"] = contents()
    save(rows([(5, "c")]), db, "t", mode="append")
    out[preset + "_append"] = contents()
    out[preset + "_restored"] = spark.conf.get("spark.sql.sources.partitionOverwriteMode") == preset
    drop_table(spark, db, "t")
spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
save(rows([(1, "a")]), db, "t", partition_cols=["p"])
out["partition_columns"] = partition_columns(spark, db, "t")
from tablewright.operators.publishing import NewTable, migrate_table, publish_tables
for n in (2, 3):
    publish_tables(spark, db, {"u": NewTable(spark.range(n).selectExpr("id", "'x' AS p"), ["p"])})
migrate_table(spark, db, "u", "id decimal(5,1), added int, p string", ["p"])
out["published"] = [[str(r.id), r.added, r.p] for r in read_table(spark, db, "u").orderBy("id").collect()]
drop_table(spark, db, "u")
out["describe"] = [tuple(r) for r in describe_table(spark, db, "t").collect()]
create_database(spark, db, description="second")
out["description"] = database_info(spark, db).description
out["tables_kept"] = table_exists(spark, db, "t")
try:
    drop_database(spark, db)
    out["refused"] = False
except Exception:
    out["refused"] = True
drop_table(spark, db, "t")
drop_database(spark, db)
out["dropped"] = not database_exists(spark, db)
with scratch_database(spark, "scratch", root=here + "/databases") as scratch:
    save(rows([(1, "a")]), scratch, "s")
out["scratch_gone"] = not database_exists(spark, scratch)
print("RESULT " + json.dumps(out))
'''


def test_lifecycle_under_hive():
    workdir = tempfile.mkdtemp(prefix="run-hive-", dir="/tmp")
    script = os.path.join(workdir, "lifecycle.py")
    with open(script, "w") as f:
        f.write(SCRIPT)
    done = subprocess.run(
        [sys.executable, script, REPO], cwd=workdir, capture_output=True, text=True, timeout=600
    )
    lines = [line for line in done.stdout.splitlines() if line.startswith("RESULT ")]
    assert lines, done.stderr[-3000:]
    out = json.loads(lines[-1][len("RESULT "):])
    assert out["catalog"] == "hive"
    for preset in ("static", "dynamic"):
        assert out[preset + "_partitions"] == [[1, "a"], [3, "b"]]
        assert out[preset + "_overwrite"] == [[4, "c"]]
        assert out[preset + "_append"] == [[4, "c"], [5, "c"]]
        assert out[preset + "_restored"]
    assert out["partition_columns"] == ["p"]
    assert out["published"] == [[f"{i}.0", None, "x"] for i in range(3)]
    assert out["describe"] == [["id", "int", False], ["p", "string", True]]
    assert out["description"] == "second" and out["tables_kept"]
    assert out["refused"] and out["dropped"] and out["scratch_gone"]
