-- needs: dim_actor_strict
SELECT * FROM dim_actor_strict
