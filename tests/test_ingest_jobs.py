"""Test both ingestion paths end to end, from settings to views, with a stub HTTP transport.

The API key and all malformed responses are synthetic.
"""

import csv
import io
from dataclasses import replace
from datetime import date
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pytest
from hypothesis import example
from hypothesis import strategies as st
from quotelake.sources import http
from quotelake.sources.service import RestService
from tests.support import (
    at,
    make_response_body,
    local_path,
    values,
)

API_KEY = "made-up-key"
URL = "https://api.example/assets"

ALPHA_BODY = make_response_body(
    {"id": "alpha", "rank": "1", "priceUsd": "5.5", "tokens": {}, "newField": "x"}
)
BETA_BODY = make_response_body(
    {"ID": "beta", "rank": "2.0", "priceUsd": "1", " PriceUSD ": 2, "name": ""}
)


def make_stub_service(responses, query_param, timeout, **options):
    """Build a stub service that looks up responses by a query parameter and times out if none matches."""
    api_key = API_KEY

    def stub_transport(url, headers, request_timeout):
        if (
            headers != {"Authorization": f"Bearer {api_key}"}
            or request_timeout != timeout
        ):
            return 401, "{}"
        (param_value,) = parse_qs(urlsplit(url).query)[query_param]
        if param_value not in responses:
            raise TimeoutError(f"gave up on {headers}")
        return responses[param_value]

    return RestService(API_KEY, transport=stub_transport, tasks=2, **options)


def pages(*responses, attempt_no=1):
    responses_by_offset = {
        str(offset): response for offset, response in enumerate(responses)
    }
    return make_stub_service(responses_by_offset, "offset", 60, attempt_no=attempt_no)


CSV_TEXT = st.text(st.sampled_from(list(',"\\\r\n\t #\0aé🚀')), min_size=1, max_size=6)


def test_default_transport_returns_error_responses_and_protects_api_key(
    monkeypatch, lake
):
    def raise_rate_limit_error(request, timeout):
        assert (
            request.unredirected_hdrs == {"Authorization": API_KEY}
            and not request.headers
        )
        raise HTTPError(
            request.full_url, 429, "busy", {}, io.BytesIO("espère".encode())
        )

    monkeypatch.setattr(http, "urlopen", raise_rate_limit_error)
    assert http.http_get(URL, {"Authorization": API_KEY}, 30) == (429, "espère")
    with pytest.raises(OSError, match="scheme"):
        http.http_get(local_path(lake.root).as_uri(), {}, 30)
