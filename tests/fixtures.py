"""Small report rows built by the tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from postmarket.schemas import DEVICE_REPORTS


def device(seq="1", brand="B", code="ABC", mfr="MFR", generic="G", cls="2", specialty="Cardiovascular"):
    return {"device_sequence_number": seq, "brand_name": brand, "generic_name": generic,
            "manufacturer_d_name": mfr, "model_number": None, "catalog_number": None, "lot_number": None,
            "device_report_product_code": code, "implant_flag": None, "udi_di": None,
            "openfda": {"device_class": cls, "device_name": generic,
                        "medical_specialty_description": specialty, "regulation_number": None}}


def text(key, body, kind="Description of Event or Problem"):
    return {"mdr_text_key": key, "text_type_code": kind, "text": body}


def patient(sex="Female", outcomes=("Other",), seq="1"):
    return {"patient_sequence_number": seq, "patient_age": "54 YR", "patient_sex": sex, "patient_weight": None,
            "patient_problems": ["Pain"], "sequence_number_outcome": list(outcomes) if outcomes is not None else None}


def report(key="1", **kw):
    row = {
        "mdr_report_key": key, "report_number": f"R-{key}", "event_type": "Malfunction",
        "report_source_code": "Manufacturer report", "reporter_occupation_code": None,
        "adverse_event_flag": "N", "product_problem_flag": "Y", "manufacturer_name": "MFR",
        "number_devices_in_event": "1", "number_patients_in_event": "1",
        "date_received": "20240110", "date_of_event": "20240101", "date_report": "20240105",
        "source_type": ["Other"], "type_of_report": ["Initial submission"], "product_problems": ["Leak"],
        "device": [device()], "mdr_text": [text(f"t{key}", "The seal was found leaking during use.")],
        "patient": [patient()],
        "_partition": "2024q1-0001", "_export_date": dt.date(2026, 12, 6),
        "_src_file": "https://example.invalid/device/event/2024q1/device-event-0001-of-0001.json.zip",
        "_loaded_at": dt.datetime(2026, 12, 7),
    }
    row.update(kw)
    return row


def reports_df(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in DEVICE_REPORTS.fields) for r in rows], DEVICE_REPORTS)
