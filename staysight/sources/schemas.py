"""Declared schemas of the warehouse tables.

Reading with a declared schema keeps every job's input types fixed, so a
changed export fails loudly instead of silently changing a join key or a
timestamp semantic. Timestamps are wall-clock times without a time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DateType()
_TS = T.TimestampNTZType()
_F = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


PERSON = _schema(
    ("person_id", _L),
    ("gender_source_value", _S),
    ("year_of_birth", _I),
    ("birth_datetime", _TS),
    ("death_datetime", _TS),
    ("palliative_datetime", _TS),
    ("lib_hop", _S),
)

VISIT_OCCURRENCE = _schema(
    ("visit_occurrence_id", _L),
    ("person_id", _L),
    ("visit_start_datetime", _TS),
    ("visit_end_datetime", _TS),
    ("visit_source_value", _S),
    ("care_site_id", _L),
)

NOTE = _schema(
    ("note_id", _L),
    ("person_id", _L),
    ("visit_occurrence_id", _L),
    ("note_text", _S),
    ("note_title", _S),
    ("note_class_source_value", _S),
    ("note_date", _D),
    ("note_datetime", _TS),
    ("care_site_id", _L),
    ("care_site_name", _S),
    ("visit_start_date", _D),
)

MEASUREMENT = _schema(
    ("measurement_id", _L),
    ("person_id", _L),
    ("visit_occurrence_id", _L),
    ("measurement_datetime", _TS),
    ("measurement_source_value", _S),
    ("value_as_number", _F),
    ("unit_source_value", _S),
)

PROCEDURE_OCCURRENCE = _schema(
    ("procedure_occurrence_id", _L),
    ("person_id", _L),
    ("visit_occurrence_id", _L),
    ("procedure_source_value", _S),
    ("procedure_datetime", _TS),
)

ENDPOINTS = _schema(
    ("person_id", _L),
    ("lib_hop", _S),
    ("fail_death_dtsort", _F),
    ("fail_soin_palliatif_dtsort", _F),
)

CCAM = _schema(
    ("ben_nir_psa", _S),
    ("exe_soi_dtd", _S),
    ("dgn_pal", _S),
    ("dgn_rel", _S),
    ("cam_prs_ide", _S),
    ("eta_num", _S),
    ("rsa_num", _S),
)

UCD = _schema(
    ("nir_ano_17", _S),
    ("exe_soi_dtd", _S),
    ("dgn_pal", _S),
    ("dgn_rel", _S),
    ("ucd_ucd_cod", _S),
    ("eta_num", _S),
    ("rsa_num", _S),
)

IR_BEN_R = _schema(
    ("ben_idt_ano", _S),
    ("ben_dcd_dte", _D),
    ("ben_nai_ann", _S),
    ("ben_sex_cod", _I),
    ("ben_rng_gem", _I),
)

DRUGS = _schema(("drug", _S))

BRAT_FILES = _schema(("path", _S), ("content", _S), ("size_bytes", _L))

NER_PREDICTIONS = _schema(
    ("doc_id", _S),
    ("step", _I),
    ("start", _I),
    ("end", _I),
    ("label", _S),
    ("score", _F),
)

TABLES: dict[str, T.StructType] = {
    "person": PERSON,
    "visit_occurrence": VISIT_OCCURRENCE,
    "note": NOTE,
    "stay_report": NOTE,
    "measurement": MEASUREMENT,
    "procedure_occurrence": PROCEDURE_OCCURRENCE,
    "endpoints": ENDPOINTS,
    "ccam": CCAM,
    "ucd": UCD,
    "ir_ben_r": IR_BEN_R,
    "drugs": DRUGS,
    "brat_files": BRAT_FILES,
    "ner_predictions": NER_PREDICTIONS,
}
