from bucketmerge.functions import text


def test_clean_name(spark):
    # Made-up names: decomposed accents, odd spacing, empty and null.
    rows = [("  Ana   Maria ",), ("José  Lo",), ("",), ("   ",), (None,), ("X",)]
    df = spark.createDataFrame(rows, "n string")
    got = [r[0] for r in df.select(text.clean_name("n")).collect()]
    assert got == ["Ana Maria", "José Lo", None, None, None, "X"]
    keys = [r[0] for r in df.select(text.name_key("n")).collect()]
    assert keys[0] == "ana maria"


def test_names_of_a_table_without_any(spark):
    df = spark.createDataFrame([(None,), (None,)], "n string")
    assert [tuple(r) for r in df.select(text.clean_name("n"), text.name_key("n")).collect()] == [(None, None)] * 2
    assert df.where("false").select(text.clean_name("n")).collect() == []


def test_any_white_space_counts_as_space_in_names(spark):
    # A made-up name with a no-break space, a line break, a file separator and capital letters outside A-Z.
    df = spark.createDataFrame([("\u00a0ÉVA\n\x1c ÖZ\t",)], "n string")
    assert tuple(df.select(text.clean_name("n"), text.name_key("n")).first()) == ("ÉVA ÖZ", "éva öz")


def test_clean_uuid(spark):
    rows = [
        (" 29346855-1382-432D-8388-6CA50CCCCE94 ",),
        ("293468551382432d83886ca50cccce94",),
        ("29346855-1382-432d",),
        ("not a uuid",),
        (None,),
    ]
    df = spark.createDataFrame(rows, "u string")
    got = [r[0] for r in df.select(text.clean_uuid("u")).collect()]
    assert got == ["29346855-1382-432d-8388-6ca50cccce94"] * 2 + [None, None, None]


def test_canonical_category(spark):
    cats = spark.createDataFrame([("Valdi",), ("Ostric",)], "c string")
    lookup = text.category_lookup(cats, "c")
    df = spark.createDataFrame([(" valdi ",), ("OSTRIC",), ("Nowhere",), (None,)], "x string")
    got = [r[0] for r in df.select(text.canonical_category("x", lookup)).collect()]
    assert got == ["Valdi", "Ostric", None, None]


def test_cleansing_is_idempotent(spark, data_root):
    from bucketmerge.plans.quality import cleanse_profiles
    from bucketmerge.sources import read_nationalities, read_user_profiles

    d = f"{data_root}/sf0.001"
    lookup = text.category_lookup(read_nationalities(spark, d), "nationality", "nationality_id")
    once = cleanse_profiles(read_user_profiles(spark, d), lookup)
    twice = cleanse_profiles(once, lookup)
    assert sorted(once.collect(), key=str) == sorted(twice.collect(), key=str)
