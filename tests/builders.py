"""Small made-up inputs for tests. All names, phones and places are invented."""

from __future__ import annotations

import datetime as dt
import json

T0 = dt.datetime(2026, 5, 1, 2, 0, 0)


def doc(pid="P1", name="Example Kitchen", address="12 Market St, Ameerpet, Hyderabad, Telangana 500016, India",
        phone="+91 90000 00042", rating=4.3, reviews=512, status="OPERATIONAL", lat=17.4351, lng=78.4479,
        btype="restaurant", cell="c1", **extra):
    d = {"id": pid, "displayName": {"text": name, "languageCode": "en"}, "formattedAddress": address,
         "internationalPhoneNumber": phone, "rating": rating, "userRatingCount": reviews,
         "websiteUri": f"https://example.com/{pid}", "googleMapsUri": f"https://maps.example.com/{pid}",
         "businessStatus": status, "location": {"latitude": lat, "longitude": lng},
         "_business_type": btype, "_search_lat": lat, "_search_lng": lng, "_h3_index": cell}
    d.update(extra)
    return {k: v for k, v in d.items() if v is not None}


def landed(spark, rows):
    """rows: (document dict or None, ingested_at) pairs."""
    data = [(None if d is None else json.dumps(d), ts) for d, ts in rows]
    return spark.createDataFrame(data, "raw_data string, ingested_at timestamp_ntz")


def listing(spark, files):
    """files: (path, cell_id, business_type, written_at, body) tuples."""
    data = [(p, c, b, w.date(), w, len(body.encode()), body) for p, c, b, w, body in files]
    return spark.createDataFrame(
        data, "path string, cell_id string, business_type string, run_date date, "
              "written_at timestamp_ntz, size_bytes bigint, body string")
