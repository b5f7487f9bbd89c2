"""Hand-written text samples with PII annotated as «kind:value».

All names, addresses, numbers and keys are synthetic test data.
"""

import re

ANNOTATED_TEXT = """
Signed by «name:John Smith»
The lease was witnessed by «name:Odile Marchetti» on Tuesday.
Please forward this to Mrs «name:Okonkwo» before noon.
Hi «name:Priya», the invoice is attached.
Sincerely, «name:Tobias Lindqvist»
Patient: «name:Hana Novak»
We spoke with «name:Maria Delgado» about the delay.
«name:David Brennan» will chair the meeting.
I am «name:Sarah O'Neill» and I run the shop.
Attn: «name:Luc Fontaine»
Ask «name:Wendeline Achterberg» for the keys.
According to Professor «name:Ibarra», the data are sound.
She moved to «address:221 Baker St» last spring.
Ship it to «address:1600 Maple Drive», please.
Our flat is at «address:7 North Harbour Road».
«address:48B Willow Court» has been sold.
Deliveries go to «address:9020 Sunset Blvd» after five.
He grew up at «address:14 Kettle Row».
my password is «secret:hunter2secret»
The wifi password is «secret:Tr0ub4dor» until Friday.
export API_KEY=«secret:9f8e7d6c5b4a39281706f5e4»
pwd: «secret:blue7Horse»
Authorization: Bearer «secret:aZ3kLm9QpX2vTn8RwY5cBd1F»
Call «phone:555 123 4567»
You can reach me on «phone:(555) 010-2288» most days.
Mobile: «phone:07700 900123»
Fax «phone:555-0142»
Her number is «phone:555.010.7731».
His social security number is «national_id:987-65-4321».
SSN «national_id:987654321»
Dear Customer, your order has shipped.
Dear Sir or Madam,
The 2008 Wall Street crash wiped out many savings.
In 1969 Abbey Road topped the charts.
New York is larger than San Francisco.
Thanks for reading. Next Week we look at Fractions.
The password is stored as a salted hash.
Your password must have 12 characters.
Order 123 456 789 was shipped on 2019-04-09.
Commit 3f2a9c1 fixes the build for Python 3.12.
Chapter 12 The Long Way Home
The budget rose from 1,250,000 to 1,400,000 in 2021.
Hello World is the first program.
Signed by both parties in good faith.
"""


def parse_annotated_lines():
    """Yield each line with its annotations stripped, and its (kind, start, end) spans."""
    for line in ANNOTATED_TEXT.strip().splitlines():
        spans = []
        while match := re.search(r"«(\w+):(.*?)»", line):
            spans.append((match[1], match.start(), match.start() + len(match[2])))
            line = line[: match.start()] + match[2] + line[match.end() :]
        yield line, spans
