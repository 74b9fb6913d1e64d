"""Hand-written sentences with PII annotated as «kind:value».

They share no template with the training examples. All addresses and numbers are synthetic.
"""

import re

_ANNOTATION_PATTERN = re.compile("«([a-z]+):([^»]+)»")

SENTENCES = """\
Give the front desk a ring on «phone:020 7946 0958» before noon.
Our hotline, «phone:800-555-0199», is staffed around the clock.
Tel.: «phone:030/9018200», Montag bis Freitag.
Vous pouvez nous joindre au «phone:01 99 00 12 34» le matin.
Teléfono: «phone:912 345 678», de lunes a viernes.
Text me at «phone:(415) 555-0132» when you land.
Her cell is «phone:646.555.0175» but she rarely picks up.
Fax «phone:0161 496 0123» or post the form to us.
From abroad dial «phone:+44 20 7946 0321» and ask for Sam.
Mobile: «phone:07700 900123»
Questions go to «email:help [at] example [dot] org» as usual.
Send the draft to «email:m.rossi(at)example.net» by Friday.
I am «email:pat at example dot com» if you need me.
Schreiben Sie an «email:jürgen.weiß@example.de» oder kommen Sie vorbei.
Reply-To: <«email:noreply+tickets@mail.example.com»>
My address is «email:lee @ example.org» without the spaces.
The beacon called home to «ip:203[.]0[.]113[.]57» every hour.
Failed password for root from «ip:198.51.100.23» port 22.
The resolver listens on «ip:2001:db8:85a3::8a2e:370:7334» only.
Traffic came from «ip:2001:0db8:0000:0042:0000:8a2e:0370:7334» overnight.
Block «ip:192.0.2[.]14» at the firewall.
I paid with my Amex «card:3782 822463 10005» yesterday.
The charge on «card:378734493671000» was declined twice.
Use «card:4242.4242.4242.4242» with any future expiry.
Kartennummer «card:5555-5555-5555-4444», gültig bis März.
Diners card «card:30569309025904» expires in May.
The city had 8 804 190 inhabitants at the last census.
ISBN 978-3-16-148410-0 is the second edition.
The meeting moved to 2023-11-05 at 14:30:00 sharp.
Revenue rose to $12500000 in the third quarter.
Your tracking code is 9400111899223197428491.
Pi is roughly 3.14159265 and e is 2.71828182.
The war lasted 1914-1918, the next one 1939-1945.
Upgrade to lodash@4.17.21 or later.
Retina screens load banner@2x.png instead.
We met at noon.Then we left.
The adapter's hardware id is 00:1b:44:11:3a:b7.
Invoice 2024-000173 is overdue.
The log entry is stamped 1699999999123.
Light travels 299792458 metres in a second.
Der Umsatz lag bei 12.345.678 Euro.
The winning numbers were 4 8 15 16 23 42.
Patent 7,654,321 and case 21-10457 were cited.
Call std::vector::reserve before the loop.
Have a look at example.com for details.
"""


def parse_annotated_sentences() -> list[tuple[str, set[tuple[str, int, int]]]]:
    """Return each sentence with its markup removed, along with its (kind, start, end) PII spans."""
    examples = []
    for sentence in SENTENCES.splitlines():
        spans = set()
        while match := _ANNOTATION_PATTERN.search(sentence):
            spans.add((match[1], match.start(), match.start() + len(match[2])))
            sentence = sentence[: match.start()] + match[2] + sentence[match.end() :]
        examples.append((sentence, spans))
    return examples
