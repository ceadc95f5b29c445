"""A micro fixture small enough to check by eye.

The rows are made up for the tests.  They are built so that the usual
parameters ('30397', '19368', 2009, 85, courses 581/545/591) select
something, and so that retakes, ties, empty sections, idle instructors,
shared names and overlapping student and instructor ids all occur.
"""

from decimal import Decimal

STUDENT = [
    ("30397", "Ada", "Comp. Sci.", 8),
    ("20", "Ada", "Languages", 84),
    ("3", "Bo", "Biology", 85),
    ("40", "Cy", "Marketing", 0),
    ("50", "Di", "Biology", None),
    ("19368", "Eli", "Comp. Sci.", 5),
]

INSTRUCTOR = [
    ("19368", "Eli", "Comp. Sci.", Decimal("70000.00")),
    ("40", "Cy", "Marketing", Decimal("50000.00")),
    ("60", "Fen", "Marketing", Decimal("60000.00")),
    ("70", "Fen", "Biology", Decimal("65000.00")),
]

COURSE = [
    ("581", "Databases", "Comp. Sci.", 3),
    ("545", "Databases", "Comp. Sci.", 3),
    ("591", "Compilers", "Comp. Sci.", 4),
    ("100", "Latin", "Languages", 2),
    ("200", "Thesis", "Biology", 82),
    ("300", "Botany", "Biology", 3),
]

COURSE_SECTION = [
    ("581", "1", "Fall", 2008),
    ("581", "1", "Spring", 2009),
    ("545", "1", "Fall", 2009),
    ("591", "1", "Fall", 2009),
    ("100", "1", "Fall", 2009),
    ("200", "1", "Spring", 2010),
    ("300", "1", "Fall", 2009),
]

TAKES = [
    ("30397", "581", "1", "Fall", 2008, "F"),
    ("30397", "581", "1", "Spring", 2009, "B"),
    ("30397", "100", "1", "Fall", 2009, "A+"),
    ("20", "100", "1", "Fall", 2009, "A+"),
    ("20", "200", "1", "Spring", 2010, "A"),
    ("20", "591", "1", "Fall", 2009, None),
    ("3", "200", "1", "Spring", 2010, "F"),
    ("3", "545", "1", "Fall", 2009, None),
]

TEACHES = [
    ("19368", "581", "1", "Fall", 2008),
    ("19368", "545", "1", "Fall", 2009),
    ("19368", "591", "1", "Fall", 2009),
    ("60", "581", "1", "Fall", 2008),
    ("60", "581", "1", "Spring", 2009),
    ("60", "545", "1", "Fall", 2009),
    ("70", "200", "1", "Spring", 2010),
]

ROWS = dict(
    student=STUDENT,
    instructor=INSTRUCTOR,
    course=COURSE,
    course_section=COURSE_SECTION,
    takes=TAKES,
    teaches=TEACHES,
)
