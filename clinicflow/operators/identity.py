"""Patients registered twice: one record stays for each person, and the whole history moves to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.functions.exprs import digits
from clinicflow.operators.tables import merge_duplicate_keys
from clinicflow.session import output_dir
from clinicflow.sources.tables import Tables, distinct_rows, write_table

TAX_ID_DIGITS = 11
#: Tables that name a patient in a column; ``contatos`` names patients in nested lists.
HISTORY = ["agendamentos", "solicitacoes", "autorizacoes", "exame_agendamentos", "lista_espera"]
COUNTED = HISTORY[:3]


def same_person(pacientes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge records whose tax ids have the same 11 digits. Returns the patients that stay and, for each removed record,
    ``paciente_id`` and ``mantido_id``, the record that it became.

    The earliest record stays, the smallest id among equals, and takes what it lacks from the others in the same order.
    Each column is therefore the first value that is set, which Spark combines before the shuffle: a tax id typed into
    very many records costs one row a task. Records without a complete tax id stay as they are."""
    key, age = digits("cpf"), F.struct("criado_em", "id")
    known = F.coalesce(F.length(key) == TAX_ID_DIGITS, F.lit(False))
    keyed = pacientes.where(known).withColumn("_key", key)
    first = [F.min_by(c, F.when(F.col(c).isNotNull(), age)).alias(c) for c in pacientes.columns if c != "id"]
    people = keyed.groupBy("_key").agg(F.min_by("id", age).alias("id"), F.count("*").alias("_records"), *first)
    twice = people.where("_records > 1").select("_key", F.col("id").alias("mantido_id"))
    removed = keyed.select("_key", F.col("id").alias("paciente_id")).join(twice, "_key").where("paciente_id != mantido_id")
    kept = people.select(*pacientes.columns).unionByName(pacientes.where(~known))
    return kept, removed.select("paciente_id", "mantido_id")


def rekey_links(contatos: DataFrame, removed: DataFrame) -> DataFrame:
    """``contatos`` whose links name the patients that stay. Only contacts with a removed patient are joined to the new
    ids; the others and the order of links stay as they are."""
    links = contatos.select("id", F.explode("vinculos.paciente_id").alias("paciente_id")).distinct()
    new_ids = links.join(removed, "paciente_id").groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.struct("paciente_id", "mantido_id"))).alias("_new"))

    def moved(link):
        old = link["paciente_id"]
        return link.withField("paciente_id", F.coalesce(F.when(old.isNotNull(), F.col("_new")[old]), old))

    links = F.when(F.col("_new").isNull(), F.col("vinculos")).otherwise(F.transform("vinculos", moved))
    return contatos.join(new_ids, "id", "left").withColumn("vinculos", links).select(*contatos.columns)


def unify_patients(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """The new ``pacientes``, ``contatos`` and :data:`HISTORY` tables, and one row per removed record with the number of
    appointments, requests and authorizations that named it. Repeated appointments are dropped."""
    kept, removed = same_person(tables["pacientes"])
    removed = removed.persist()
    history = {name: distinct_rows(tables[name], name) if name == "agendamentos" else tables[name] for name in HISTORY}
    ids = removed.select(F.col("paciente_id").alias("old_id"), F.col("mantido_id").alias("new_id"))
    new = merge_duplicate_keys(tables["pacientes"], ids, {name: (rows, "paciente_id") for name, rows in history.items()})
    new |= {"pacientes": kept, "contatos": rekey_links(tables["contatos"], removed)}
    del new["dim"]
    named = removed.select("paciente_id", *[F.lit(0).alias(n) for n in COUNTED])
    for name in COUNTED:
        found = history[name].select("paciente_id").join(removed, "paciente_id")
        named = named.unionByName(found.select("paciente_id", *[F.lit(int(n == name)).alias(n) for n in COUNTED]))
    counts = named.groupBy("paciente_id").agg(*[F.sum(n).alias(n) for n in COUNTED])
    return new, removed.join(counts, "paciente_id").select("paciente_id", "mantido_id", *COUNTED)


def run_unify_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the seven tables with one record per person, and return the removed records."""
    t = Tables(spark, base_dir)
    new, removed = unify_patients({name: t.get(name) for name in ["pacientes", "contatos", *HISTORY]})
    root = output_dir(spark, "unified_patients")
    for name, rows in new.items():
        write_table(rows, f"{root}/{name}.parquet")
    return removed
