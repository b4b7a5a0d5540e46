"""Builders of OTLP/JSON log export documents for tests (all content is made up for the tests)."""

from __future__ import annotations

import json

BASE_NANOS = 1_901_999_580_000_000_000


def value(v):
    if isinstance(v, bool):
        return {"boolValue": v}
    if isinstance(v, int):
        return {"intValue": str(v)}
    if isinstance(v, float):
        return {"doubleValue": v}
    if isinstance(v, dict):
        return {"kvlistValue": {"values": [{"key": k, "value": value(x)} for k, x in v.items()]}}
    return {"stringValue": v}


def record(body, i=0, attributes=None, severity_text=None, severity_number=None, camel=False, trace_id="", span_id=""):
    r = {"timeUnixNano": str(BASE_NANOS + i), "body": value(body), "traceId": trace_id, "spanId": span_id}
    r["attributes"] = [{"key": k, "value": value(v)} for k, v in (attributes or {}).items()]
    if severity_text is not None:
        r["severityText" if camel else "severity_text"] = severity_text
    if severity_number is not None:
        r["severityNumber" if camel else "severity_number"] = severity_number
    return r


def document(records, service="test-svc", resource=None, indent=None):
    attrs = {"service.name": service, **(resource or {})}
    doc = {
        "resourceLogs": [
            {
                "resource": {"attributes": [{"key": k, "value": value(v)} for k, v in attrs.items()]},
                "scopeLogs": [{"scope": {}, "logRecords": records}],
            }
        ]
    }
    return json.dumps(doc, indent=indent)
