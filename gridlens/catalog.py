"""Every report by name, for the command line and for tests.

Each entry is a function of ``(spark, data_dir)`` returning a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridlens.plans import capacity, consumption, fleet, generation, landed, landing, load_review, mix_types
from gridlens.plans import plants, regional, statement, trends, world
from gridlens.streaming import current

Report = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Report] = {
    # Paged API responses and international consumption.
    "parse_api_pages": consumption.parse_api_pages,
    "rejected_api_pages": consumption.rejected_api_pages,
    "product_catalog": consumption.product_catalog,
    "resolve_product_ids": consumption.resolve_product_ids,
    "monthly_fossil_consumption": consumption.monthly_fossil_consumption,
    "world_fossil_consumption": consumption.world_fossil_consumption,
    "world_vs_national_consumption": consumption.world_vs_national_consumption,
    "consumption_rollup_check": consumption.consumption_rollup_check,
    "annual_energy_consumption": consumption.annual_energy_consumption,
    "fossil_family_consumption_by_area": consumption.fossil_family_consumption_by_area,
    "area_fossil_consumption_share": consumption.area_fossil_consumption_share,
    "product_unit_listing": consumption.product_unit_listing,
    # Landed text exports.
    "decode_landed_text": landed.decode_landed_text,
    "landed_file_encodings": landed.landed_file_encodings,
    "fuel_prices": landed.fuel_prices,
    "historical_shares": landed.historical_shares,
    "historical_mix_ranking": landed.historical_mix_ranking,
    "latest_generation_mix": landed.latest_generation_mix,
    "mix_labels": landed.mix_labels,
    "in_state_generation": regional.in_state_generation,
    "imported_generation": regional.imported_generation,
    "system_generation": regional.system_generation,
    "regional_subtotal_check": regional.regional_subtotal_check,
    "regional_generation_bands": regional.regional_generation_bands,
    "regional_import_share": regional.regional_import_share,
    # Plant generation records.
    "generation_shares": generation.generation_shares,
    "generation_totals": generation.generation_totals,
    "state_generation_shares": generation.state_generation_shares,
    "generation_share_bands": generation.generation_share_bands,
    "generation_latest_rank": generation.generation_latest_rank,
    "generation_rollup_levels": generation.generation_rollup_levels,
    "unmapped_fuel_codes": generation.unmapped_fuel_codes,
    "plant_total_reconciliation": generation.plant_total_reconciliation,
    "revision_report": generation.revision_report,
    "late_landing_report": generation.late_landing_report,
    "plant_reporting_span": generation.plant_reporting_span,
    # Generator inventory.
    "capacity_shares": capacity.capacity_shares,
    "capacity_gw": capacity.capacity_gw,
    "state_capacity_shares": capacity.state_capacity_shares,
    "capacity_latest_rank": capacity.capacity_latest_rank,
    "capacity_share_bands": capacity.capacity_share_bands,
    "unmapped_technologies": capacity.unmapped_technologies,
    "capacity_additions_by_year": capacity.capacity_additions_by_year,
    "state_capacity_additions": capacity.state_capacity_additions,
    "capacity_retirements_by_year": capacity.capacity_retirements_by_year,
    "inventory_coverage": capacity.inventory_coverage,
    "plant_monthly_capacity": capacity.plant_monthly_capacity,
    "approx_distinct_generators": capacity.approx_distinct_generators,
    "approx_capacity_quantiles": capacity.approx_capacity_quantiles,
    # Sector capacity statement.
    "year_end_capacity_shares": statement.year_end_capacity_shares,
    "year_end_capacity_bands": statement.year_end_capacity_bands,
    "year_end_capacity_latest_rank": statement.year_end_capacity_latest_rank,
    "statement_total_check": statement.statement_total_check,
    "earliest_statement_rows": statement.earliest_statement_rows,
    "inventory_vs_statement": statement.inventory_vs_statement,
    # Plant registry joins.
    "authority_capacity_shares": plants.authority_capacity_shares,
    "authority_generation_shares": plants.authority_generation_shares,
    "operator_generation_top10": plants.operator_generation_top10,
    "plants_without_records": plants.plants_without_records,
    "orphan_plant_records": plants.orphan_plant_records,
    "generation_by_plant_kind": plants.generation_by_plant_kind,
    "plant_capacity_factor": plants.plant_capacity_factor,
    "state_capacity_factor": plants.state_capacity_factor,
    "plant_generation_mix": generation.plant_generation_mix,
    "plant_primary_source_switches": generation.plant_primary_source_switches,
    "state_renewable_growth_top10": generation.state_renewable_growth_top10,
    "generator_uprates": capacity.generator_uprates,
    # Countries and published capacity.
    "world_generation_shares": world.world_generation_shares,
    "country_generation_shares": world.country_generation_shares,
    "world_generation_bands": world.world_generation_bands,
    "world_generation_twh": world.world_generation_twh,
    "first_positive_year": world.first_positive_year,
    "share_change_yoy": world.share_change_yoy,
    "country_latest_mix_rank": world.country_latest_mix_rank,
    "top_solar_share_areas": world.top_solar_share_areas,
    "world_rollup_reconciliation": world.world_rollup_reconciliation,
    "world_capacity_shares": world.world_capacity_shares,
    "world_capacity_gw": world.world_capacity_gw,
    "area_capacity_shares": world.area_capacity_shares,
    "world_capacity_bands": world.world_capacity_bands,
    "implied_capacity_factor": world.implied_capacity_factor,
    "generation_vs_capacity_mix": world.generation_vs_capacity_mix,
    # Landing and streaming.
    "land_generation_records": landing.land_generation_records,
    "land_generator_snapshots": landing.land_generator_snapshots,
    "stream_generation_current": current.stream_generation_current,
    "stream_generator_current": current.stream_generator_current,
    "stream_monthly_generation_totals": current.stream_monthly_generation_totals,
    # Histories, long spans and load reviews.
    "out_of_service_spells": fleet.out_of_service_spells,
    "generator_history": fleet.generator_history,
    "state_fleet_age": fleet.state_fleet_age,
    "plant_record_mismatches": fleet.plant_record_mismatches,
    "trailing_year_generation_mix": trends.trailing_year_generation_mix,
    "generation_share_vintages": trends.generation_share_vintages,
    "long_run_generation_mix": trends.long_run_generation_mix,
    "generation_forecast": trends.generation_forecast,
    "generation_mix_types": mix_types.generation_mix_types,
    "unreadable_measures": load_review.unreadable_measures,
    "fossil_fuel_cost": consumption.fossil_fuel_cost,
    "energy_self_sufficiency": consumption.energy_self_sufficiency,
    "plant_capacity_factor_outliers": plants.plant_capacity_factor_outliers,
    "operator_portfolios": plants.operator_portfolios,
    "statement_monthly_capacity": statement.statement_monthly_capacity,
    "landed_csv_cells": landed.landed_csv_cells,
}
