from pharmaloom.catalogue.routes import classify_routes
from pharmaloom.plans.ingredients import classify_injection_route
from tests.support import assert_rows_equal

# Synthetic cases: (form, dose_ref, is_injected, keyword_verdict).
DESCRIPTIONS = [
    ("solution injectable", "1 ml", True, "agreed"),
    ("solution", "une poche pour perfusion", True, "agreed"),
    ("solution", "une seringue", True, "agreed"),
    ("solvant", "2 ml à injecter", True, "agreed"),
    ("gel injectable", "1 g de gel", True, "agreed"),
    ("solution injectable et buvable", "une ampoule", True, "agreed"),
    ("Injectable retard", "1 ml", True, "missed"),
    ("émulsion", "un STYLO", True, "missed"),
    ("solution à diluer", "voie INTRA-VEINEUSE", True, "missed"),
    ("suspension sous-cutane\u0301e", None, True, "missed"),
    ("poudre pour solution (I.V.)", "un flacon", True, "missed"),
    ("pansement perforé", "un pansement", False, "wrongly_caught"),
    ("vaccin buvable", "une dose", False, "wrongly_caught"),
    ("sirop", "une seringue doseuse", False, "wrongly_caught"),
    ("solution, ne pas injecter", "1 ml", False, "wrongly_caught"),
    ("vernis à usage superficiel", "1 g", False, "wrongly_caught"),
    ("COMPRIMÉ ", "", False, "agreed"),
    ("timbre cutané", "un timbre", False, "agreed"),
    ("solution", "une dose de 50 µl", False, "agreed"),
]

# Synthetic cases with wordings that the route cues don't list: (form, dose_ref, is_injected).
OTHER_WORDINGS = [
    ("solution pour nutrition entérale", "une poche", False),
    ("solution", "une poche pour irrigation", False),
    ("gaz", "une cartouche", False),
    ("solution S.C.", "1 ml", True),
    ("solution de conservation d'organes", "une poche de 1000 ml", False),
    ("liquide pour inhalation par vapeur", "une cartouche", False),
    ("émulsion pour nutrition parentérale", "une poche à trois compartiments", True),
    ("poudre et solvant pour suspension intra-articulaire", "un flacon", True),
    ("solution pour anesthésie péridurale", "une poche", True),
    ("gel rectal", "une seringue préremplie", False),
    ("lyophilisat oral", "un lyophilisat", False),
    ("concentré à diluer, à administrer par PERFUSION lente", "10 ml", True),
    ("bâton pour application cutanée", "un stylo applicateur", False),
    ("suspension à libération prolongée", "un stylo prérempli", True),
    ("solution pour lavage ophtalmique", "une poche", False),
]


def classify(spark, rows):
    return classify_routes(
        spark.createDataFrame(rows, "cis long, form string, dose_ref string")
    )


def test_classifies_route_and_keyword_verdict_from_description(spark):
    result = classify(
        spark, [(cis, *case[:2]) for cis, case in enumerate(DESCRIPTIONS)]
    )
    expected = [(cis, *case[2:]) for cis, case in enumerate(DESCRIPTIONS)]
    assert_rows_equal(result.select("cis", "is_injected", "keyword_verdict"), expected)


def test_container_alone_does_not_determine_route(spark):
    result = classify(
        spark, [(cis, *case[:2]) for cis, case in enumerate(OTHER_WORDINGS)]
    )
    expected = [(cis, case[2]) for cis, case in enumerate(OTHER_WORDINGS)]
    assert_rows_equal(result.select("cis", "is_injected"), expected)


def test_incomplete_descriptions_fall_back_to_same_then_similar_products(spark):
    rows = [
        *((cis, "solution", "une seringue") for cis in (1, 2)),
        *((3, "solution", dose_ref) for dose_ref in ("une dose", None)),
        (4, "SOLUTION", ""),
        (5, "comprimé", "un comprimé"),
        (5, "solvant", "2 ml à injecter"),
        (6, None, None),
        (None, "comprimé", None),
    ]
    assert_rows_equal(
        classify(spark, rows).drop("keyword_verdict"),
        [
            *((cis, True, "device", "seringue") for cis in (1, 2)),
            (3, False, "no_cue", None),
            (4, True, "similar_products", "solution"),
            (5, True, "stated_route", "injecter"),
            (6, False, "unknown", None),
        ],
    )


def test_every_product_is_classified_exactly_once(spark, catalogue):
    result = classify_injection_route(spark, catalogue.folder).filter(
        "is_injected IS NOT NULL"
    )
    products_sql = "SELECT DISTINCT cis FROM compositions WHERE cis IS NOT NULL"
    catalogue.assert_equal(result.select("cis"), products_sql)
