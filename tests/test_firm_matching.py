import random

from feescope.operators import firm_matching
from feescope.plans import catalog, inputs
from feescope.sources.tables import read_table, write_table
from tests.support import column, frame, read_stored_rows

# All firm names are synthetic test data.
QUOTED_FIRMS = ["Harbor Light Pay"] * 3 + [
    "HARBOR LIGHT PAY",
    "harbor",
    "Café Société, Ltd.",
    None,
    "???",
]
QUOTED_FIRMS += [
    "Northway Bank",
    "Northway Post",
    "Marlowa Transfer",
    "Marlowe Transfer",
]
QUOTED_FIRMS += ["Zip", "Zip", "Zip Cargo", "Sun Gold Bay", "Gold Sun Bay"]

EXPECTED = {
    "Harbor Light Pay": ("Harbor Light Pay", "exact"),
    "HARBOR LIGHT PAY": ("Harbor Light Pay", "spelling"),
    " cafe societe ltd": ("Café Société, Ltd.", "spelling"),
    "harbor": ("Harbor Light Pay", "brand"),
    "Harbour Light Pay": ("Harbor Light Pay", "typo"),
    "Harbor Lihgt Pay": ("Harbor Light Pay", "typo"),
    "HarborL ight Pay": ("Harbor Light Pay", "typo"),
    "HarbourLightPay": ("Harbor Light Pay", "typo"),
    "Post Northway": ("Northway Post", "order"),
    "Bay Gold Sun": (None, "none"),
    "zip": ("Zip", "spelling"),
    "???": ("???", "exact"),
    "Zap": (None, "none"),
    "northway": (None, "none"),
    "Northway Exchange": (None, "none"),
    "Marlowi Transfer": (None, "none"),
    "!!!": (None, "none"),
    "": (None, "none"),
}


def test_match_firms_uses_strictest_rule_and_skips_ambiguous_names(either_size, spark):
    quotes_df = frame(spark, "quotes", [{"firm": firm} for firm in QUOTED_FIRMS])
    rows = [{"offer_id": i, "firm": firm} for i, firm in enumerate([*EXPECTED, None])]
    matches_df = firm_matching.match_firms(
        frame(spark, "offers", rows + rows), quotes_df
    )
    assert sorted(matches_df.collect()) == sorted(
        (raw_name, *match, 1) for raw_name, match in EXPECTED.items()
    )

    renamed_df = firm_matching.with_matched_firms(
        frame(spark, "offers", rows), matches_df
    )
    expected_firms = [firm or raw_name for raw_name, (firm, _) in EXPECTED.items()]
    assert column(renamed_df, "firm", "offer_id") == [*expected_firms, None]


def test_match_firms_resolves_misspelled_names(spark, data_root):
    quotes_df = inputs.quotes(spark, data_root / "sf0.01")
    firms = sorted(
        firm
        for firm, n in quotes_df.groupBy("firm").count().dropna().collect()
        if n >= 20
    )
    rng, expected = random.Random(2), {}
    for firm in firms:
        pos = rng.randrange(1, 8)
        # Deliberately corrupted variants: uppercase, first word only, one deletion, one substitution.
        variants = [
            firm.upper(),
            firm.split()[0],
            firm[:pos] + firm[pos + 1 :],
            firm[:pos] + "j" + firm[pos + 1 :],
        ]
        expected |= dict.fromkeys(variants, firm)
    matches_df = firm_matching.match_firms(
        frame(spark, "offers", [{"firm": name} for name in expected]), quotes_df
    )
    actual = dict(matches_df.dropna().select("offer_firm", "matched_firm").collect())
    assert actual.items() <= expected.items()
    assert len(actual) >= 0.99 * len(expected) > 200


def test_match_firms_resolves_most_user_entered_names(spark, medium_dir):
    offers_df = read_table(spark, medium_dir, "typed_offers").withColumnRenamed(
        "entry_id", "offer_id"
    )
    matches_df = firm_matching.match_firms(offers_df, inputs.quotes(spark, medium_dir))
    counts_by_rule = dict(matches_df.groupBy("match_rule").sum("n_offers").collect())
    assert set(counts_by_rule) == {
        "exact",
        "spelling",
        "brand",
        "order",
        "typo",
        "none",
    }
    assert counts_by_rule["none"] < 0.25 * sum(counts_by_rule.values())


def test_match_counts_cover_all_offers_with_non_null_firm(spark, messy_dir):
    offer_ids = {
        row["offer_id"]
        for row in read_stored_rows(messy_dir, "offers")
        if row["firm"] is not None
    }
    matches = catalog.match_offer_firms(spark, messy_dir).collect()
    assert sum(row.n_offers for row in matches) == len(offer_ids)
    assert len({row.offer_firm for row in matches}) == len(matches)


def test_misspelled_firm_does_not_create_duplicate_service(spark, tmp_path):
    offers = [
        {"firm": "ACME  PAY"},
        {"firm": "acme", "pickup_method": None},
        {"firm": "Newcomer"},
    ]
    write_table(frame(spark, "quotes", [{"firm": "Acme Pay"}]), tmp_path, "quotes")
    write_table(frame(spark, "offers", [*offers, {"firm": None}]), tmp_path, "offers")
    extended_df = catalog.extend_catalog_with_matched_offers(spark, tmp_path)
    assert extended_df.orderBy("offer_id").select(
        "firm", "pickup_method", "offer_id"
    ).collect() == [
        ("Acme Pay", "Cash", None),
        ("Acme Pay", None, 2),
        ("Newcomer", "Cash", 3),
    ]
