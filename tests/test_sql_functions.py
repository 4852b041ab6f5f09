"""The rules called from SQL give what the jobs compute."""

from pyspark.sql import functions as F

from leadmill.functions.sql import register_rules, rules


def test_rules_in_sql(spark):
    assert set(register_rules(spark)) == set(rules())
    texts = ["Need a QUOTE today", "free money and crypto", "Patrol in Markham", "slow, it's \"poor\" \\ 100%", "", None, "looking for a realtor in Vaughan"]
    rows = [(t, i % 6, i * 2, t, i + 5) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "context string, rating int, client_fit int, review string, urgency int")
    df.createOrReplaceTempView("made_up_leads")
    for name, (parameters, rule) in rules().items():
        called = spark.sql(f"SELECT {name}({', '.join(parameters)}) AS r FROM made_up_leads")
        assert called.collect() == df.select(rule.alias("r")).collect(), name
        assert "Python" not in called._jdf.queryExecution().executedPlan().toString()
    assert spark.sql("SELECT urgency_score('Need a quote today')").first()[0] == 10
    assert df.select(F.expr("infer_city(context)").alias("c")).where("c = 'Markham'").count() == 1
