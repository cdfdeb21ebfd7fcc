"""Stub model that returns fixed, synthetic responses for tests."""

import json

DESCRIPTION = "壽星送蛋糕"


def open_model(instruction: str, response_schema: dict | None):
    labels = dict(
        cuisine_category="日式", restaurant_category=["甜點"], promo_type="免費贈送"
    )
    response = (
        json.dumps({**labels, "description": DESCRIPTION})
        if response_schema
        else DESCRIPTION
    )
    return lambda prompt: response
