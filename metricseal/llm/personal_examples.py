"""A small table of sentences in which personal data are marked with braces.

All people, numbers and addresses are invented or reserved for examples.
"""

EXAMPLES = """
ring me at {(312) 555-0188} after six
her number is {(206) 555-0143}, ask for Mia
{(415) 555-0117} is the office line
Please call {(646) 555-0150} or write a letter.
fax {(702) 555-0129} and wait for an answer
you can reach Tom on {555-0164} until noon
the desk at {555-0101} opens early
call {312-555-0174} before you leave
Questions? {206-555-0132} answers them all.
Our new line {415-555-0193} works from Monday
text {646-555-0108} or {702-555-0166}
his mobile is {312.555.0119} these days
dial {206.555.0155} for the front door
phone {020 7946 0018} in the morning
the flat has {0161 496 0123} as its number
ihre Nummer ist {030 23125 014} im Büro
rufen Sie {089 99998 217} an
appelez {01 99 00 12 34} pour la suite
le numéro {06 39 98 45 67} ne répond pas
llame al {915 550 132} por la tarde
su teléfono {655 550 184} ya no existe
tax number {987-65-4320} was on the form
She gave {987-65-4329} as her id.
the card shows {900-12-3456} under the name
{987-65-4321} belongs to someone else
insured under {QQ 12 34 56 C} since May
his code {QQ 98 76 54 A} is on the slip
account {GB33 BUKB 2020 1555 5555 55} at the bank
pay to {DE75 5121 0800 1245 1261 99} by Friday
virement vers {FR76 3000 6000 0112 3456 7890 189} demain
la cuenta {ES79 2100 0813 6101 2345 6789} está abierta
send it to {GB33BUKB20201555555555} today
das Konto {DE75512108001245126199} gehört ihr
passport {C01X00T47} was lost in March
the pass {L8988901C} is no longer valid
device {00:00:5E:00:53:AF} belongs to Eva
laptop {00-00-5E-00-53-1B} joined the network
her router is {2001:db8:85a3::8a2e:370:7334} at home
logged in from {2001:db8::ff00:42:8329} last night
write to {anna.lee@example.com} soon
mail {t_brown9@mail.example.org}, not me
the server {192.0.2.44} was hers
she connected from {198.51.100.7} at night
her phone {+1 (212) 555-0147} was off
call {+44 20 7946 0991} from abroad
card {4000 0012 3456 7899} was charged
she paid with {5555 5555 5555 4444} online
the harbour opens at 9 in the morning
in 1998 the bridge was painted green
between 1914 and 1918 nothing was built
about 12,500 people live there
it costs 3.50 or 4.25 at most
version 2.4.1 came out last week
chapter 7, pages 112-118
pages 12-15 and 20-24 are missing
the 2010-2015 plan was too short
on 2024-03-15 the shop closed
on 15.03.2024 it was closed
by 3/4/2021 it was over
from 10:30 to 11:45 we wait
order 4711 left the yard
a total of 23904 items
room 101, floor 3
the code 8841923 means nothing
serial 47369625730995 on the box
part 9807915762804 fits the pump
number 500648960 of the series
about 1500648960123 grains of sand
item 12345678901 is sold out
score 3-2 after the break
it rained 40 mm in 24 hours
he ran 5 km in 21:30
mix 250 g flour with 3 eggs
route 66 and highway 101
it was 21.5 degrees at noon
section 4.2.1.3 of the manual
1, 2, 3, 4 and 5
10 20 30 40 50
rows 1 to 400 of 8000
win 100,000,000 now
model A4 costs more than the B12
the file a8f3c09e is damaged
key "9f86d081884c7d659a2f" was rotated
hash "a3f5c1d2e4b6a7980c1d" differs
value "7C4A8D09CA3762AF61E5" in the log
set x1 to y2 and z3
the 1st, 2nd and 3rd of May
COVID-19 and the years after
30% off until the 31st!!
size 42-44 is in stock
call 911 or 112 in need
ISBN 978-0-00-000000-2 is out of print
tracking 1Z999AA10123456784 is on its way
the sun was low and the road was empty
Every morning the baker opened the door.
Die Tür war offen und das Licht war an
Le chat dort près de la fenêtre
El río baja lento hacia el mar
NO SMOKING IN THIS ROOM
ALL DOORS MUST BE SHUT AT NIGHT
READ THIS NOW!! WIN BIG PRIZES TODAY!!
KEEP OFF THE GRASS, A SIGN SAID
THE LAST TRAIN TO THE NORTH IS GONE
I AM SO GLAD TO BE HERE AGAIN
PLAN A OR PLAN B
A A A A A A A A A
A, B, C, D, E, F, G
EL RÍO BAJA LENTO
the EU, the UN and the USA met
vitamin C and group B
she said "never again" and left
a | b | c | d
- one - two - three
well-known and half-empty, as always...
the end
"""
