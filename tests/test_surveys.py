"""Survey texts as typed columns. The texts in the first test are made up for it."""

import pytest
from pyspark.sql import functions as F
from martwright.plans.job_reports import store_surveys, survey_answers
from martwright.session import new_run_dir
from martwright.sources.warehouse import Warehouse

UNREADABLE = ("unreadable", *[None] * 6)


def test_unreadable_texts_are_stored_apart(spark):
    persons = spark.createDataFrame([(1, '{"birth_year": 1980}'), (2, "{"), (3, None)], "businessentityid long, demographics string")
    warehouse = Warehouse(spark, new_run_dir(spark, "surveys"))
    assert {(r[0], r.format, r.birth_year) for r in store_surveys(persons, warehouse).collect()} == {
        (1, "json", 1980),
        (2, "unreadable", None),
    }
    assert [tuple(r) for r in warehouse.read("surveys", "unreadable").collect()] == [(2, "{")]


def test_answers_of_all_persons(spark, odd):
    answers = survey_answers(spark, odd)
    kinds = {r["format"]: r for r in answers.groupBy("format").agg(F.count("*").alias("n"), F.count("education").alias("e")).collect()}
    assert set(kinds) == {"json", "xml", "unreadable"} and kinds["unreadable"].e == 0 < kinds["xml"].e
    assert answers.count() == answers.select("businessentityid").distinct().count()
