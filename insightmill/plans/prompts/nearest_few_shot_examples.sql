SELECT review_id, slot, shot_id, similarity FROM closest_shots
