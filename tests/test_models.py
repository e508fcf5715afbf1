"""Tests that models are accurate on held-out data and that it does not leak into training."""

import datetime as dt

import numpy as np
import pytest
from almoner.models import forecast
from tests.support.records import values


def area_under_roc(labels, scores):
    positives = labels.sum()
    rank_sum = scores.rank()[labels].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * (~labels).sum())


def test_forecast_matches_numpy_least_squares(build):
    monthly_totals = np.random.default_rng(0).integers(-50, 1000, 36) * (
        np.arange(36) % 5 > 0
    )
    donations = [
        {
            "donation_date": dt.datetime(2020 + t // 12, t % 12 + 1, 9),
            "amount": int(total),
        }
        for t, total in enumerate(monthly_totals)
        if total
    ]
    excluded_donations = [{"amount": 7}, {"amount": 7, "donation_date": "2023-01-01"}]
    tables = build(projects=[{}], donation=donations + excluded_donations)
    design_matrix = np.column_stack([np.tile(np.eye(12), (4, 1)), np.arange(48)])
    coefficients, *_ = np.linalg.lstsq(design_matrix[:36], monthly_totals)
    forecast_df = forecast.donation_forecast(tables, 2023, history_years=3)
    assert np.allclose(
        values(forecast_df, "forecast_amount", by="month"),
        design_matrix[36:] @ coefficients,
    )


def number_to_word(number):
    """Encode a number as a unique synthetic word, one letter per digit."""
    return "".join(chr(ord("a") + int(digit)) for digit in f"{number:05d}")
