"""Portal specifications and business constants.

The two fact builds differ only in settings, so a portal is described by a
``PortalSpec`` and a third portal is configuration, not code.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class PortalSpec:
    """How one portal's staged listings become facts."""

    name: str
    dictionary_column: str
    date_encoding: str  # "date" or "epoch_millis"
    required: tuple[str, ...]
    genders: tuple[str, ...]
    categories: tuple[str, ...]
    excluded_ids: tuple[str, ...]
    dictionary_join: str  # "inner" drops unmapped rows, "left" keeps them as NULL
    price_strip: str  # characters removed from the price text before parsing
    dollar_repair: bool  # whether a '$' currency means a dollar quote to convert


PORTAL_A = PortalSpec(
    name="portal_a",
    dictionary_column="portal_a_value",
    date_encoding="date",
    required=("gender", "category", "brand"),
    genders=("Women", "Men"),
    categories=("clothing", "shoes", "bags"),
    excluded_ids=(),
    dictionary_join="inner",
    price_strip=",",
    dollar_repair=False,
)

PORTAL_B = PortalSpec(
    name="portal_b",
    dictionary_column="portal_b_value",
    date_encoding="epoch_millis",
    required=("gender", "category", "brand", "price", "portal_itemid"),
    genders=("women", "men"),
    categories=("Clothing", "Shoes", "Bags"),
    excluded_ids=("item",),
    dictionary_join="left",
    price_strip=",$",
    dollar_repair=True,
)

PORTALS = (PORTAL_A, PORTAL_B)

# A currency starting with '$' marks a dollar quote: the price is divided by this
# many dollars per Kuwaiti dinar and relabelled KWD.
DOLLAR_MARKER = "$"
DOLLARS_PER_KWD = Decimal("3.22")
DOLLAR_REPAIR_CURRENCY = "KWD"
DOLLAR_COUNTRY = "kw"

# Local currency code of each storefront country.
LOCAL_CURRENCY = {"sa": "SAR", "ae": "AED", "kw": "KWD", "qa": "QAR", "bh": "BHD"}

# Local currency units per US dollar, for building a rates table when none is given.
DEFAULT_UNITS_PER_USD = {
    "sa": Decimal("3.76"),
    "ae": Decimal("3.67"),
    "kw": Decimal("0.31"),
    "qa": Decimal("3.64"),
}

# Number of storefront countries that frequency tables are averaged over.
STOREFRONT_COUNTRIES = 4

# Gender and category dictionaries as (canonical, portal A spelling, portal B spelling).
GENDER_ENTRIES = (("men", "Men", "men"), ("women", "Women", "women"))
CATEGORY_ENTRIES = (
    ("clothing", "clothing", "Clothing"),
    ("shoes", "shoes", "Shoes"),
    ("bags", "bags", "Bags"),
)

# Brand dictionary derivation: how many of portal A's top brands to take, and the
# spelling aliases that map portal A's spelling onto portal B's.
BRAND_TOP_K = 11
BRAND_ALIASES = {"MAISON AURELLE": "Maison Aurelle"}

# Brand added by default when the dictionary is extended: frequent in portal A, not mapped yet.
NEW_BRAND_ENTRY = ("Fentor Milano", "Fentor Milano", "Fentor Milano")

# Files withdrawn by default: the feed, and the pattern of the file names of one worker's crawl day.
FAULTY_FILES = ("portal_b", "%/dt=2026-03-10/%-2.json")

# Prototype subset used for quick experiments.
PROTOTYPE_BRANDS = ("Maison Aurelle", "MAISON AURELLE", "Tessaline")
PROTOTYPE_COUNTRIES = ("kw", "ae")
