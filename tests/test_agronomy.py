from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from cropsky.functions.evaporation import (
    potential_evapotranspiration,
    extraterrestrial_radiation,
)
from cropsky.operators.agronomy import (
    simulate_water_balance,
    false_springs,
    moisture_deficits,
)
from cropsky.operators.masks import Mask
from tests.awkward import box
from tests.comparing import assert_rows
from tests.rows import day, create_readings_df, rings


def test_evapotranspiration_matches_fao_56_worked_examples(spark):
    southern_spring = extraterrestrial_radiation(lit(-20), lit(date(2023, 9, 3)))
    lyon_in_july = potential_evapotranspiration(
        *map(lit, (26.6, 14.8, 45.72, date(2023, 7, 15)))
    )
    polar_night = extraterrestrial_radiation(lit(85), lit(date(2023, 12, 21)))
    actual = spark.range(1).select(southern_spring, lyon_in_july, polar_night).first()
    assert tuple(actual) == pytest.approx((32.2, 5.0, 0), abs=0.05)


def test_false_spring_requires_frost_after_warm_spell_and_before_midsummer(spark):
    def make_spell(lat, first_day, warm_days):
        temperatures = [(25, 15)] * warm_days + [(5, -3)]
        return [
            (variable, day(day_number, first_day), lat, 0.25, value)
            for day_number, values in enumerate(temperatures, start=1)
            for variable, value in zip(("tmax", "tmin"), values)
        ]

    april = date(2024, 4, 1)
    october = date(2023, 10, 1)
    affected_rows = make_spell(0.25, april, 10) + make_spell(-0.25, october, 10)
    unaffected_rows = (
        make_spell(0.5, april, 9)
        + make_spell(0.5, october, 10)
        + make_spell(-0.5, april, 10)
    )
    mask = Mask.of_rings(rings(spark, {"both": box(-1, 0, 1, 1)}))
    result_df = false_springs(
        create_readings_df(spark, affected_rows + unaffected_rows), mask
    )
    assert_rows(result_df, [("Land", "both", 2024, 3, 2, 2 / 3, -3)])


def test_deficit_grows_slower_past_critical_level_and_is_clamped():
    demands = pa.array([[30.0, 30.0, 10.0, 10.0, 10.0], [500.0, 9.0], [4.0]])
    rain = pa.array([[0.0, 0.0, 0.0, 4.4, 200.0], [0.0, 1.0], [1.0]])
    deficits = simulate_water_balance(demands, rain, capacity_mm=100, critical_mm=50)
    assert deficits.flatten().to_pylist() == pytest.approx(
        [30, 60, 68, 70, 0, 100, 99, 3]
    )


def test_deficit_stays_within_capacity_and_carries_across_years(spark):
    weather = {"tmax": 35, "tmin": 20, "precip": 0}
    rows = [
        (name, day(n), 0.5, 0.5, weather[name])
        for name in weather
        for n in range(-60, 60)
    ]
    mask = Mask.of_rings(rings(spark, {"desert": box(0, 0, 1, 1)}))
    daily_pdf = (
        moisture_deficits(create_readings_df(spark, rows), mask, 120, 60)
        .orderBy("date")
        .toPandas()
    )
    assert daily_pdf.deficit.is_monotonic_increasing
    assert (
        0 < daily_pdf.deficit.iloc[0] < 10 and 119 < daily_pdf.deficit.iloc[-1] <= 120
    )
    assert daily_pdf.stressed_share.tolist() == (daily_pdf.deficit > 60).tolist()
