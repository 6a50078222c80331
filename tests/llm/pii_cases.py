"""Sentences that were written by hand and not from the training templates. All values are made up for the tests.

Personal data stands in double braces after its kind. Most of it is in a form that no strict pattern matches.
"""

from __future__ import annotations

import re

_ANNOTATED_TEXT = """
You can reach the front desk at {{phone:(415) 555 0132}} between nine and five.
Mobile: {{phone:07700 900123}} (evenings only)
For bookings ring {{phone:020 7946 0958}} and ask for the manager.
Tel {{phone:030 1234567}}, Fax {{phone:030 1234568}}
Appelez-nous au {{phone:01 99 00 12 34}} avant midi.
Mi teléfono es {{phone:612 345 678}}, llámame.
Text STOP to unsubscribe or dial {{phone:1-800-555-0199}} toll free.
{"name": "Sam", "phone": "{{phone:202-555-0173}}", "age": 41}
<a href="tel:{{phone:2025550173}}">Call us</a>
WhatsApp {{phone:+91 98765 43210}} for details.
Their cell is {{phone:646.555.0111}}, but they never pick up.
Téléphone : {{phone:06.39.98.12.34}}
Office line {{phone:(02) 5550 1234}} is closed on Sundays.
Write to {{email:sam.lee(at)example.com}} with your entry.
Mail: {{email:info [at] example.co.uk}}
My address is {{email:k_ortiz at example dot com}} if you need it.
Send questions to {{email:help AT example DOT org}} please.
Contact {{email:pat [AT] example [DOT] net}} for reprints.
Maintainer: {{email:robin{at}example{dot}org}}
From: Alex <{{email:alex+news@mail.example.com}}>
The login came from {{ip:2001:db8:85a3::8a2e:370:7334}} last night.
inet6 {{ip:fe80::1ff:fe23:4567:890a}} prefixlen 64
{{ip:203.0.113.57}} - - [10/Oct/2024:13:55:36] "GET / HTTP/1.1" 200 2326
Listening on [{{ip:2001:db8::7}}]:8080 now.
Amex {{card:371449635398431}} expires 04/29.
I paid with {{card:5555-5555-5555-4444}} and got no receipt.
Card {{card:4012 8888 8888 1881}} 12/27 was declined.
Diners {{card:3056 930902 5904}} is on file.
Bitte überweisen auf {{iban:DE02 1203 0000 0000 2020 51}} bis Freitag.
IBAN: {{iban:NL91ABNA0417164300}} BIC: ABNANL2A
Pay into {{iban:GB82 WEST 1234 5698 7654 32}} by Monday.
Mi cuenta es {{iban:ES91 2100 0418 4502 0005 1332}}.
Applicant SSN {{ssn:078-05-1120}} was verified.
social security no. {{ssn:219 09 9999}}, born 1971
Questions? {{phone:312-555-0164}} ext. 12 is the help desk.
Unsere Hotline {{phone:0800 1234567}} ist kostenlos.
Lost dog, reward!! {{phone:(503)555-0148}}
name,phone,city / Kim,{{phone:617-555-0102}},Boston
Reception: {{phone:0113 496 0123}} | Mon-Fri
Give me a buzz on {{phone:0491 570 156}} when you land.
Reply to {{email:d.okafor (at) example (dot) edu}} by Tuesday.
mailto:{{email:press @ example.org}}
ssh admin@host from {{ip:2001:db8:0:1:1:1:1:1}} failed twice.
DNS servers {{ip:198.51.100.1}} {{ip:198.51.100.2}} answered.
pan={{card:378734493671000}}&cvv=1234
My Discover is {{card:6011 0009 9013 9424}} 09/28 737, go ahead.
Virement : {{iban:FR14 2004 1010 0505 0001 3M02 606}} merci.
Konto {{iban:AT61 1904 3002 3457 3201}} (Spenden)
Employee 17, {{ssn:457-55-5462}}, hired in May.
Flight 2291 leaves gate 14 at 0745, row 32 seat 4.
Commit 4815162342 fixed issue #1234567.
Odds were 100-250-1000 at the close.
The population grew from 1 234 567 to 2 345 678 between 1990-2010.
Tracking number 9400 1000 0000 0000 0000 00 shows no movement.
Upgrade to build 10.0.19045.3803 before Friday.
See pages 1123-1147 of volume 88.
The timestamp 1736467200 is midnight, and 1736467200000 is the same in milliseconds.
ISBN 0-306-40615-2 is out of print.
Use std::vector or Foo::add for that.
The meeting runs 09:30:00 to 11:45:00 on 12/03/2025.
Pi is about 3.14159265358979 and e is 2.718281828.
Scores: 101 98 87 110 95
Revenue was $12,345,678.90, or EUR 11.345.678,12.
Install react@18.2.0 or look at the dot files.
Patent US 7654321 covers part 4455-667-889.
The MAC is 00:1a:2b:3c:4d:5e on that switch.
Coordinates 48.858370, 2.294481 mark the tower.
ZIP code 10001-2345 lies in Manhattan.
"""


def _parse_annotations(line: str) -> tuple[str, set[tuple[str, int, int]]]:
    text, *parts = re.split(r"\{\{(\w+):(.*?)\}\}", line)
    spans = set()
    for pii_type, value, trailing_text in zip(parts[::3], parts[1::3], parts[2::3]):
        spans.add((pii_type, len(text), len(text) + len(value)))
        text += value + trailing_text
    return text, spans


HAND_LABELLED = dict(map(_parse_annotations, _ANNOTATED_TEXT.strip().splitlines()))
