"""Platform tokens, operating systems and state codes from made-up agent and location strings."""

from __future__ import annotations

from pyspark.sql import functions as F

from churnscope.functions import devices, locations

AGENT = "Mozilla/5.0 ({}) Engine/1.0 (KHTML, like Gecko)"
CASES = [
    ("Macintosh; Intel Mac OS X 10_9", "Mac", "Mac", "Mac"),
    ("Windows NT 6.1; WOW64", "Windows", "Windows 7", "Windows 7"),
    ("Windows NT 6.3; WOW64", "Windows", "Windows 8.1", "Windows 8.1"),
    ("Windows NT 6.2", "Windows", "Windows 8.0", "Windows 8"),
    ("Windows NT 6.0", "Windows", "Windows Vista", "Windows Vista"),
    ("Windows NT 5.1", "Windows", "Windows XP", "Windows XP"),
    ("iPhone; CPU iPhone OS 7_1 like Mac OS X", "Mac", "iPhone", "iPhone"),
    ("iPad; CPU OS 7_1 like Mac OS X", "Mac", "iPad", "iPad"),
    ("X11; Linux x86_64", "Linux", "Linux", "Linux"),
    ("compatible; MSIE 10.0; Windows NT 6.2", "Windows", "Windows 7", "Windows 8"),
    ("Android 4.4; Mobile", "Android 4.4", "Android 4.4", "Android 4.4; Mobile"),
]


def test_device_attributes(spark):
    df = spark.createDataFrame([(AGENT.format(p),) for p, *_ in CASES] + [("no parentheses",), (None,)], "ua string")
    out = df.select(
        devices.os_family(F.col("ua")).alias("family"), devices.os_version(F.col("ua")).alias("version"),
        devices.os_by_rules(devices.platform_text(F.col("ua"))).alias("rules"),
    ).collect()
    for (platform, family, version, rules), r in zip(CASES, out):
        assert (r["family"], r["version"], r["rules"]) == (family, version, rules), platform
    assert out[-2]["version"] is None and out[-1]["family"] is None


def test_location_states(spark):
    cases = [("Fresno, CA", "CA", "CA"), ("New York-Newark, NY-NJ-PA", "NY-NJ-PA", "NY-NJ-PA"),
             ("Boston-Cambridge, MA-NH", "MA-NH", "MA-NH"), ("Nowhere", None, "Nowhere"),
             ("Town, County, WA", "County", "WA")]
    df = spark.createDataFrame([(c[0],) for c in cases], "loc string")
    out = df.select(locations.state_second_part(F.col("loc")).alias("a"),
                    locations.state_last_part(F.col("loc")).alias("b")).collect()
    for (loc, second, last), r in zip(cases, out):
        assert (r["a"], r["b"]) == (second, last), loc
