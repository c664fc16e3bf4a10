"""Edge-case rows for each rule. All names, numbers and malformed bodies are synthetic test data."""

import json
from datetime import date, datetime

from studyloom.feeds import irb, protocols
from tests.support import (
    at,
    call,
    make_protocol_list,
    person,
    protocol,
    study,
    submission,
)

ENROLLMENT_FORM = {f"total_{race}": 2 for race in protocols.RACES}
TITLE = "Effects of Zorbex on Left-Handed Sleep in Ten Tall Adults"
TARGET_ENROLLMENT_FORM = {**ENROLLMENT_FORM, "total_white": 50}
TIMES = [
    *(
        f"03-10T02:30:00{zone}"
        for zone in ("", "Z", "-00:30", "+14:00", "+25:00", "z", ".5", "+0100")
    ),
    *(
        "02-30T00:00:00",
        "03-10T24:00:00",
        "03-10T23:59:60",
        "03-10",
        "3-10T02:30:00",
        "03-10 02:30:00",
    ),
]


def make_enrolling_protocol(nct_number, first_enrolled, status="Open", **fields):
    return protocol(
        nct_number=nct_number,
        date_first_part_enrolled=first_enrolled,
        tracker_accrual_status=status,
        **fields,
    )


PROTOCOLS = {
    "X-1": protocol(
        nct_number="NCT00000001",
        primary_completion_date="2/29/2020",
        resultsPublishedCTGov="YES",
    ),
    "X1": protocol(
        nct_number="NCT00000001",
        primary_completion_date="6/15/2023",
        tracker_accrual_status="Open",
    ),
    "X-2": protocol(
        nct_number="NCT00000002", primary_completion_date="6/15/2024", accrual_inst=None
    ),
    "X-3": protocol(
        nct_number="NCT00000003", primary_completion_date="9/13/2023", z_number="a-1"
    ),
    "X-4": protocol(
        nct_number="NCT00000004\n",
        primary_completion_date="1/1/2020\n",
        z_number="-Z 9 901",
    ),
    "X-5": protocol(
        nct_number="NCT00000005",
        resultsPublishedCTGov="yes ",
        protocol_title='"\\N",\r\n\\',
    ),
    "X-6": protocol(
        protocol_title=TITLE,
        enrollment_forms=[ENROLLMENT_FORM, {}],
        target_enrollments=[None, ENROLLMENT_FORM],
    ),
    "X-7": protocol(
        protocol_title="Solo",
        enrollment_forms=[{**ENROLLMENT_FORM, "total_white": None}],
        irb_name="\\N",
    ),
    "X-8": protocol(
        investigators=[
            None,
            5,
            {"r": "PI"},
            person(None, "Ümit", middle=None),
            person("a", 7, "AI"),
        ]
    ),
    "X-9": protocol(investigators={"r": "PI"}),
    "X-10": protocol(206, protocol_title=12, accrual_status=True),
    "X-11": json.dumps(protocol()) + " trailing",
    "X-12": json.dumps(protocol()) + json.dumps(protocol()),
    "X-13": {"responseCode": 200, "returnedProtocol": [protocol()["returnedProtocol"]]},
    "X-14": {"responseCode": 200, "returnedProtocol": {}},
    "X-15": [protocol()],
    "X-21": make_enrolling_protocol("NCT00000021", "1/1/2020"),
    "X-22": make_enrolling_protocol("NCT00000021", "12/31/2019", "On Hold"),
    "X-23": make_enrolling_protocol("NCT00000023", "6/15/2024"),
    "X-24": make_enrolling_protocol(
        "NCT00000024",
        "6/16/2024",
        enrollment_forms=[ENROLLMENT_FORM],
        target_enrollments=[TARGET_ENROLLMENT_FORM],
    ),
    "no digits": protocol(
        tracker_accrual_status="Open", protocol_title="?!", extra={}, Extra=" "
    ),
}

SERIOUS_DETERMINATION = {irb.DETERMINATION: {"serious": True, "actions": ["Pause"]}}
IRB_RESPONSES = {
    "B1": {
        "data": {
            "parentStudyID": "B1",
            "piFirstName": " ADA ",
            "piLastName": "Quíll",
            "dateExpiration": "2024-6-15",
        }
    },
    "B3": {
        "parentStudyID": "B3",
        irb.RELATED_STUDIES: [{"name": "é", "ID": "B4"}, {"ID": 5}, {"ID": ""}, None],
    },
    "B4": {
        "parentStudyID": "B4",
        irb.RELATED_STUDIES: [{"ID": "B4"}, {"ID": "gone"}],
        irb.CATEGORY: "",
        **SERIOUS_DETERMINATION,
    },
    "B5": {
        "parentStudyID": "B3",
        irb.CATEGORY: ["x", 1, None, ["y"], {"b": 1, "a": 2}],
        **SERIOUS_DETERMINATION,
    },
    "B6": {
        "parentStudyID": "",
        irb.DETERMINATION: {"serious": "true"},
        irb.CATEGORY: '{"quoted": 1}',
    },
    "B7": {"data": None, "parentStudyID": "B7"},
    "B8": {"parentStudyID": 8},
    "": {"parentStudyID": "none", irb.RELATED_STUDIES: {"ID": "B1"}},
}


def page(token, next_token, *studies):
    return call(token, {"studies": list(studies), "nextPageToken": next_token})


EDGE_CASE_ROWS = {
    "protocol_lists": [
        call(
            "active", make_protocol_list(*PROTOCOLS, "X-16", "X-17", "X-18", None, "")
        ),
        call("2020", {"protocols": [None, 7, {"protocolNumber": "X-1"}]}),
        call("2019", make_protocol_list("X-19")),
        call("2021", make_protocol_list("X-19"), status=206),
        call("2022", {"protocols": {"protocolNumber": "X-19"}}),
    ],
    "protocol_details": [
        *[call(number, body, at(9, 2.5)) for number, body in PROTOCOLS.items()],
        call("X-16", protocol(tracker_accrual_status="Open"), at(1)),
        call("X-16", protocol(tracker_accrual_status=5), at(2)),
        call("X-16", protocol(tracker_accrual_status="open"), at(2)),
        call("X-16", {"responseCode": 404}, at(61)),
        call("X-17", {"responseCode": 404}, at(3)),
        call("X-17", protocol(), at(61), status=None),
        call("X-19", protocol()),
        call("X-20", "5"),
        call("X-20", "null"),
        call(
            "X-24",
            protocol(enrollment_forms=[{**ENROLLMENT_FORM, "total_asian": 0}]),
            at(-21),
        ),
        call("X-24", protocol(), at(-40)),
    ],
    "registry_studies": [
        call(
            "NCT00000001",
            study("NCT00000001", resultsFirstSubmitDate="2021-02-28"),
            at(9, 2.5),
        ),
        call(
            "NCT00000001",
            study("NCT00000001", primaryCompletionDateStruct={"date": "2020"}),
            at(10, 2.5),
        ),
        call(
            "NCT00000002",
            study(
                "NCT00000001", {"orgStudyIdInfo": None}, resultsFirstSubmitDate="2021-3"
            ),
        ),
        call(
            "NCT00000003",
            study(
                "NCT00000003", {"secondaryIdInfos": [{"id": "-"}, None, {"id": "X-5"}]}
            ),
        ),
        call("NCT00000004\n", study(4)),
        call(
            "NCT00000005",
            study(
                "NCT00000005",
                studyFirstSubmitDate="",
                primaryCompletionDateStruct="soon",
            ),
        ),
        call("blank", study("")),
        call(
            "NCT00000021",
            study(
                "NCT00000021",
                studyFirstSubmitDate="2020-1-22",
                overallStatus="RECRUITING",
            ),
        ),
        call(
            "NCT00000023",
            study("NCT00000023", lastUpdateSubmitDate="2023-6", overallStatus=""),
        ),
        call(
            "NCT00000024",
            study(
                "NCT00000024",
                lastUpdateSubmitDate="2023-6-14",
                overallStatus="SUSPENDED",
            ),
        ),
    ],
    "registry_pages": [
        page(
            "start-self",
            "start-self",
            study("P1", {"officialTitle": TITLE.upper() + " Again"}),
        ),
        page("start-a", "ring-1"),
        page("start-b", "ring-2", None, study(None)),
        page("start-c", "start-a"),
        page("ring-1", "ring-2", study("P2", {"officialTitle": "solo, SOLO"})),
        page("ring-2", "ring-1", study("P2")),
        page("island-1", "island-2", study("P3")),
        page("island-2", "island-1"),
        page("start-d", "nowhere"),
        page("start-e", "array"),
        call("array", []),
        call("start-f", None, status=None),
        call("start-g", {"studies": "none", "nextPageToken": ""}),
    ],
    "irb_submissions": [
        *map(submission, [*IRB_RESPONSES, "never asked", None]),
        submission("X16", "Modification", at(2)),
        submission("X16", None, at(2, 1)),
        submission("X16", "Modification", None),
        *[
            submission("B1", irb.REPORTABLE_EVENT, at(day))
            for day in (0, 0, 30, 59.99, 120)
        ],
    ],
    "irb_details": [call(key, body) for key, body in IRB_RESPONSES.items()]
    + [call("B9", "[]")],
    "review_lists": [
        call(
            "B1",
            [
                {"ID": "R1", "id": "x", "a": {"b": {}, "c": [{"z": 1, "y": None}]}},
                {"ID": "R1"},
                3,
                None,
                {},
            ],
        ),
        call(
            "B3",
            {
                "z": [{"a": 1}, {"a": [2]}],
                "data": [{"ID": 7, "state": "discarded"}, {"state": "Discarded"}],
            },
        ),
        call("B4", {}),
    ],
    "review_details": [
        call("R1", {"srSubmittedDate": "2020", "dateApproved": "2020-1", "SRID": 1}),
        call("7", {"data": []}),
        call("", {"SRID": "blank"}),
        *[
            call("outage", None, at(50, hour), status)
            for hour in range(3)
            for status in (None, 401, 404, 429, 503)
        ],
    ],
    "catalog_batches": [
        call(
            "odd",
            [{"formattedProtocolNumber": " x6", "accrualCeiling": 0}, None, [], {}],
        ),
        call("no number", [{"formattedProtocolNumber": "-", "protocolStatus": "Open"}]),
        call(
            "statuses",
            [
                {"formattedProtocolNumber": "x 1", "protocolStatus": s}
                for s in (" OPEN", " ", "Gone")
            ],
        ),
        call("wrapped", {"data": [{"formattedProtocolNumber": "X-1"}]}),
    ],
    "submission_lists": [
        call("emptied", [{"ID": "replaced"}]),
        call("emptied", [], at(1)),
        call(
            "mixed",
            [
                {"ID": ""},
                {"ID": 1.50},
                {"ID": "n", "parentStudyID": 1.50},
                None,
                "x",
                [],
                {},
            ],
        ),
        call("mixed", "[{}", at(1)),
        call(
            "times",
            [{"ID": "t", "dateSubmitted": f"2024-{suffix}"} for suffix in TIMES],
            at(9, 23),
        ),
        call("wrapped", {"data": [{"ID": "w"}]}),
    ],
    "oversight_exports": [
        {
            **call("e1", [{"protocol_number": "X-1"}, {"protocol_number": "X-2"}]),
            "records": ["X-1", "X-1", "X-2"],
        },
        {
            **call(
                "e2", [{"protocol_number": "X-3", "pi": 1.50}] * 2 + [None, 3], at(1)
            ),
            "records": ["X-2", "X-3"],
        },
        {**call("e3", '[{"protocol_number": "X-3"}', at(2)), "records": ["X-3", None]},
        call("e4", [{"protocol_number": "X-1", "pi": "not asked for"}], at(3)),
    ],
    "oversight_records": [
        {"protocol_number": "X-6", "current_enrollment": "007", "next_imv": "2024"},
        {
            "protocol_number": "X-6",
            "current_enrollment": "1234567890",
            "next_iqc": "2024-13",
        },
        {"protocol_number": "", "current_enrollment": "3"},
    ],
    "project_reports": [
        {"report_id": -1, "rpid": "1Z9-77"},
        {"report_id": -2, "rpid": "-7"},
        {"report_id": -3},
    ],
    "publications": [
        {"pub_id": -1, "report_id": -1, "published_on": date(2020, 1, 1)},
        {"pub_id": -1, "report_id": None, "citations": 9},
        {
            "pub_id": -1,
            "report_id": None,
            "citations": 1,
            "updated_at": datetime(2023, 1, 1),
        },
    ],
}
