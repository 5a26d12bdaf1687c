"""Vocabularies shared by the reports: code maps, source lists and stack orders.

Lists are in stack order, bottom first, unless said otherwise.  These values
define the published categories, so they are stated here once, as data.
"""

from __future__ import annotations

# Power-operations fuel codes (monthly plant generation) -> source.
FUEL_CODE_SOURCES: dict[str, str] = {
    "COW": "Coal",
    "NG": "Gas",
    "OOG": "Gas",
    "PEL": "Oil",
    "PC": "Oil",
    "NUC": "Nuclear",
    "WAT": "Hydro",
    "WND": "Wind",
    "SUN": "Solar",
    "GEO": "Geothermal",
    "WDS": "Wood/Waste",
    "WAS": "Wood/Waste",
    "LFG": "Wood/Waste",
    "MSW": "Wood/Waste",
    "BIO": "Wood/Waste",
    "OTH": "Wood/Waste",
}

# Nine generation sources, stack order.
GENERATION_SOURCES: list[str] = [
    "Coal", "Hydro", "Gas", "Oil", "Nuclear", "Wind", "Solar", "Wood/Waste", "Geothermal",
]

# Eleven capacity sources, stack order: the nine, then storage.
CAPACITY_SOURCES: list[str] = GENERATION_SOURCES + ["Pumped Storage", "Battery"]

# Generator inventory technology names (exact, case-sensitive) -> source.
# Anything else is "Other".
TECHNOLOGY_SOURCES: dict[str, str] = {
    "Coal Integrated Gasification Combined Cycle": "Coal",
    "Conventional Steam Coal": "Coal",
    "Conventional Hydroelectric": "Hydro",
    "Natural Gas Fired Combined Cycle": "Gas",
    "Natural Gas Fired Combustion Turbine": "Gas",
    "Natural Gas Internal Combustion Engine": "Gas",
    "Natural Gas Steam Turbine": "Gas",
    "Natural Gas with Compressed Air Storage": "Gas",
    "Petroleum Coke": "Oil",
    "Petroleum Liquids": "Oil",
    "Nuclear": "Nuclear",
    "Offshore Wind Turbine": "Wind",
    "Onshore Wind Turbine": "Wind",
    "Solar Photovoltaic": "Solar",
    "Solar Thermal with Energy Storage": "Solar",
    "Solar Thermal without Energy Storage": "Solar",
    "Wood/Wood Waste Biomass": "Wood/Waste",
    "Geothermal": "Geothermal",
    "Hydroelectric Pumped Storage": "Pumped Storage",
    "Battery Energy Storage": "Battery",
    "Batteries": "Battery",
}
OTHER_SOURCE = "Other"

# Sector capacity statement: every description ends with this suffix.
STATEMENT_SUFFIX = " Electric Power Sector, Net Summer Capacity"
# Statement description prefix -> source; Wood and Waste are added together.
STATEMENT_SOURCES: dict[str, str] = {
    "Coal": "Coal",
    "Natural Gas": "Gas",
    "Petroleum": "Oil",
    "Conventional Hydroelectric Power": "Hydro",
    "Nuclear": "Nuclear",
    "Wind": "Wind",
    "Solar": "Solar",
    "Wood": "Wood/Waste",
    "Waste": "Wood/Waste",
    "Geothermal": "Geothermal",
    "Hydroelectric Pumped Storage": "Pumped Storage",
    "Battery Storage": "Battery",
}

# Child categories of the statement -> the source that includes them.
STATEMENT_CHILDREN: dict[str, str] = {"Solar Thermal": "Solar", "Other Biomass": "Wood/Waste"}

# Country electricity table: measure column -> source, in the table's column order
# (also the column order of the wide world-shares file).
COUNTRY_MEASURES: dict[str, str] = {
    "coal_electricity": "Coal",
    "oil_electricity": "Oil",
    "gas_electricity": "Gas",
    "nuclear_electricity": "Nuclear",
    "hydro_electricity": "Hydro",
    "wind_electricity": "Wind",
    "solar_electricity": "Solar",
    "biofuel_electricity": "Bioenergy",
    "other_renewable_exc_biofuel_electricity": "Other Renewables",
}
# World generation sources, stack order.
WORLD_GENERATION_STACK: list[str] = [
    "Coal", "Hydro", "Gas", "Oil", "Nuclear", "Wind", "Solar", "Bioenergy", "Other Renewables",
]

# Capacity series (long capacity table), stack order.
CAPACITY_SERIES: list[str] = [
    "Coal", "Gas", "Oil", "Nuclear", "Hydro", "Wind", "Solar", "Bioenergy",
    "Other fossil", "Other renewables",
]
# Capacity series -> measure column of the country electricity table.
SERIES_MEASURES: dict[str, str] = {
    "Coal": "coal_electricity",
    "Gas": "gas_electricity",
    "Oil": "oil_electricity",
    "Nuclear": "nuclear_electricity",
    "Hydro": "hydro_electricity",
    "Wind": "wind_electricity",
    "Solar": "solar_electricity",
    "Bioenergy": "biofuel_electricity",
    "Other renewables": "other_renewable_exc_biofuel_electricity",
}

# World generation mix (bar chart): labels removed before the total is taken.
MIX_EXCLUDED_LABELS: list[str] = ["tide", "other sources", "solar thermal"]

# Regional cross-tab fuels, stack order.
REGIONAL_FUELS: list[str] = [
    "Coal", "Oil", "Oil/Other", "Other (Waste Heat / Petroleum Coke)", "Unspecified",
    "Unspecified Imports", "Natural Gas", "Nuclear", "Biomass", "Geothermal",
    "Large Hydro", "Small Hydro", "Solar", "Wind",
]
REGIONAL_YEARS: list[int] = list(range(2012, 2025))

# National monthly consumption series (total-energy) and their world counterparts.
NATIONAL_FOSSIL_MSN: dict[str, str] = {
    "CLTCBUS": "Coal",
    "NNTCBUS": "Natural Gas",
    "PMTCBUS": "Oil",
}
WORLD_FOSSIL_PRODUCTS: dict[str, str] = {
    "Coal": "Coal",
    "Dry natural gas": "Natural Gas",
    "Petroleum and other liquids": "Oil",
}
# Product catalog targets, matched case-insensitively as substrings.
PRODUCT_TARGETS: list[str] = ["Coal", "Natural gas", "Petroleum and other liquids"]
# Catalog target of an area's total primary energy, the denominator of fossil shares.
TOTAL_ENERGY_TARGET = "Total energy"
# Fuel family keywords, first match on the lower-cased product name wins.
FAMILY_KEYWORDS: list[tuple[str, str]] = [
    ("coal", "Coal"),
    ("gas", "Gas"),
    ("petroleum", "Oil"),
    ("oil", "Oil"),
]

# Unit factors.
MW_PER_GW = 1000.0
TBTU_PER_QUAD = 1000.0
MMBTU_PER_BARREL = 5.8
HOURS_PER_YEAR_THOUSANDS = 8.76  # TWh / (GW * 8.76) is a capacity factor

# Fuels of the regional cross-tab, stack order.
REGIONAL_STACK: list[str] = [
    "Coal", "Oil", "Oil/Other", "Other (Waste Heat / Petroleum Coke)", "Unspecified",
    "Unspecified Imports", "Natural Gas", "Nuclear", "Biomass", "Geothermal", "Large Hydro",
    "Small Hydro", "Solar", "Wind",
]
