"""Supplier entity resolution on invented spellings, and the learned model's held-out accuracy."""

import datetime as dt

from pyspark.sql import functions as F

from support import data_dir
from tenderscope import config as C
from tenderscope import jobs
from tenderscope.operators.categories import fit, held_out, labelled_descriptions, predict
from tenderscope.operators.resolution import normalised_name, supplier_entities


def test_name_normalisation(spark):
    # Invented supplier names for the test.
    names = ["Zorgal  Norte S.L.", "ZORGAL NORTE SL", "zorgal norte, s.l.u.", "Zorgal Norte S. Coop.",
             "Zorgal Norte", None, "   "]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(normalised_name("n")).collect()]
    assert got == ["ZORGAL NORTE"] * 5 + [None, None]


def test_entities_merge_id_spellings_across_sources(spark):
    base = dict(contract_id=None, buyer="B", contract_type="Servicios", description=None, tender_gross=None,
                gross=None, net=None, award_date=dt.date(2024, 1, 1), year=2024, cpv=None, cpv_label=None, sector=None)
    # Invented ids and names for the test.
    spellings = [("A", " b17350000", "Kerros Mar SL"), ("A", "B17350000", "KERROS MAR S.L."),
                 ("B", "B17350000 ", "Kerros Mar, S.L."), ("B", "A00000001", "Otra SA"), ("A", None, "Sin id"),
                 ("A", None, "Kerros Mar"), ("B", "C00000002", "Doble SL"), ("B", "C00000003", "DOBLE"), ("A", None, "Doble"),
                 ("A", None, None)]
    rows = [tuple({**base, "source": s, "ingest_seq": i, "supplier_id": sid, "supplier_name": name}[c]
                  for c in C.CONTRACT_COLUMNS) for i, (s, sid, name) in enumerate(spellings)]
    ents = {r.entity_id: r for r in supplier_entities(spark.createDataFrame(rows, C.CONTRACT_SCHEMA)).collect()}
    # "Kerros Mar" has one owner, "Doble" two, and the last contract names nobody.
    assert set(ents) == {"B17350000", "A00000001", "C00000002", "C00000003", "name:SIN ID", "name:DOBLE"}
    assert sum(r.n_contracts_a + r.n_contracts_b for r in ents.values()) == len(spellings) - 1
    e = ents["B17350000"]
    assert (e.n_ids, e.n_name_keys, e.canonical_name, e.n_contracts_a, e.n_contracts_b) == (2, 1, "KERROS MAR", 3, 1)


def test_learned_model_beats_majority_on_held_out_rows(spark):
    rows = labelled_descriptions(jobs.contracts(spark, data_dir("sf0.01")))
    known = rows.where(F.col("cpv") != C.UNCLASSIFIED_CODE)
    train, test = held_out(known)
    scored = predict(fit(train), test)
    accuracy = scored.agg(F.avg((F.col("predicted_sector") == F.col("sector")).cast("double"))).first()[0]
    majority = test.groupBy("sector").count().agg(F.max("count")).first()[0] / test.count()
    assert accuracy > max(0.8, majority + 0.3)
