"""Laws of the evidence and proof jobs on the given tables, checked by brute force."""

import glob
import hashlib
import os

from metricseal.plans import queries as q
from metricseal.sources.storage import workspace_for


def test_certificate_documents_equal_certificates(spark, sf001):
    certs = q.certify_metrics(spark, sf001).drop("certified")
    docs = q.certificate_json(spark, sf001)
    assert sorted(docs.collect()) == sorted(certs.select(*docs.columns).collect())


def test_manifest_matches_file_bytes(spark, sf001):
    rows = q.evidence_manifest(spark, sf001).collect()
    runs = os.path.join(workspace_for(spark, sf001, "evidence_manifest"), "*", "evidence")
    folder = max(glob.glob(runs), key=os.path.getmtime)
    expected = {}
    for root, _, files in os.walk(folder):
        for name in files:
            path = os.path.join(root, name)
            rel = os.path.relpath(path, folder)
            if rel in ("MANIFEST.sha256", ".MANIFEST.sha256.crc") or os.path.getsize(path) == 0:
                continue
            with open(path, "rb") as fh:
                expected[rel] = hashlib.sha256(fh.read()).hexdigest()
    assert [r.file for r in rows] == sorted(expected)
    assert {r.file: r.sha256 for r in rows} == expected
    assert any(os.path.basename(f).startswith(".") for f in expected)
    assert any(f.startswith("certificates/") for f in expected) and any(f.startswith("scorecard/") for f in expected)


def test_proof_laws(spark, sf001):
    rows = q.planted_bug_proof(spark, sf001).collect()
    by = {(r.run, r.metric): r for r in rows}
    metrics = {m for _, m in by}
    assert len(rows) == 3 * len(metrics) == 24
    assert len({r.quality_failures for r in rows}) == 1
    for m in metrics:
        assert by[("clean", m)].asDict() | {"run": None} == by[("restored", m)].asDict() | {"run": None}
        if m not in ("net_mrr", "net_revenue_mom"):
            assert by[("clean", m)].asDict() | {"run": None} == by[("planted", m)].asDict() | {"run": None}
    assert by[("planted", "net_mrr")].reconciled_status == "FAIL"
