"""Frame labels against a frame-by-frame check of every bout; tracks and bouts are made up."""

import random

from ethospark.operators.labels import frame_labels


def test_labels_cover_every_frame_of_a_bout(spark):
    rng = random.Random(3)
    tracks = {(v, "mouse1", t): (range(rng.randrange(50), 700, rng.choice((1, 3))), ["chase", "rear"][:v]) for v in (0, 1, 2) for t in ("self", "mouse2")}
    bouts = [(rng.randrange(3), 1, rng.choice((1, 2)), rng.choice(("chase", "rear", "groom")), s, s + rng.choice((0, 1, 5, 63, 64, 200, -4)))
             for s in (rng.randrange(720) for _ in range(60))]
    bouts += [(1, 1, 1, "chase", 64, 127), (1, 1, 1, "chase", 0, 10**6), (2, 1, 2, "rear", -5, 3), bouts[0], (9, 1, 1, "rear", 0, 5)]
    frames = [(*key, f, actions) for key, (there, actions) in tracks.items() for f in there]
    got = frame_labels(
        spark.createDataFrame(frames, "video_id long, agent_id string, target_id string, video_frame int, actions array<string>"),
        spark.createDataFrame(bouts, "video_id long, agent_id int, target_id int, action string, start_frame int, stop_frame int")).collect()
    expected = set()
    for video, agent, target, frame, actions in frames:
        for action in ("chase", "rear", "groom"):
            hit = any((v, f"mouse{a}", "self" if a == t else f"mouse{t}", x) == (video, agent, target, action) and start <= frame <= stop
                      for v, a, t, x, start, stop in bouts)
            if hit or action in actions:
                expected.add((video, agent, target, frame, action, int(hit)))
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
