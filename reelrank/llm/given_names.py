"""Given names by gender and script, as they are common in English, French, German, Spanish and Russian texts."""

GIVEN_NAMES = {
    "female-latin": """
        Abigail Adela Adriana Agathe Agnes Agnès Aisha Alejandra Alexandra Alice Alicia Alina Allison Amanda Amber Amelia Amelie
        Amélie Amy Ana Anaïs Andrea Angela Angelika Anita Anja Anke Ann Anna Anne Annette Annie Antonia Ashley Astrid Audrey
        Aurélie Barbara Beate Beatrice Beatriz Begoña Bernadette Betty Beverly Bianca Birgit Brenda Brigitte Britta Camila
        Camille Carla Carmen Carol Carolina Caroline Carolyn Catherine Cecilia Céline Charlotte Chantal Cheryl Chloé Christa
        Christina Christine Cindy Claire Clara Claudia Clémence Concepción Corinne Cristina Cynthia Dagmar Daniela Danielle
        Deborah Debra Denise Diana Diane Dolores Donna Doris Dorothea Dorothy Edith Eileen Elena Eleanor Élodie Elisa Elisabeth
        Élisabeth Elizabeth Elke Ellen Emilia Emily Emma Erika Esther Eva Evelyn Fatima Fernanda Florence Françoise Franziska
        Frieda Gabriela Gabriele Gabrielle Geneviève Gertrud Gisela Gloria Greta Gudrun Guadalupe Hannah Hannelore Heather Heidi
        Heike Helen Helena Helga Hélène Henriette Hildegard Ilse Ines Inès Inge Ingeborg Ingrid Irene Irina Isabel Isabella
        Isabelle Jacqueline Jana Jane Janet Janice Jean Jeanne Jennifer Jessica Joan Johanna Josephine Joyce Juana Judith Judy
        Julia Julie Juliette Jutta Karen Karin Katharina Katherine Kathleen Kathryn Katja Katrin Kelly Kerstin Kimberly Kristin
        Laura Lauren Laurence Léa Lena Leonie Leticia Lina Linda Lisa Lotte Louise Lucía Lucie Lucy Luisa Luise Magdalena Manon
        Manuela Margaret Margarita Margot Maria María Mariana Marianne Marie Marina Marion Marlene Marta Martha Martina Martine
        Mary Mathilde Megan Melanie Mélanie Melissa Mercedes Mia Michelle Mónica Monika Monique Nadine Nancy Natalia Natalie
        Nathalie Nicole Nina Nora Núria Odile Olga Olivia Pamela Patricia Paula Paulina Pauline Petra Pilar Rachel Raquel Rebecca
        Regina Renate Rita Rocío Rosa Rosemarie Ruth Sabine Sabrina Samantha Sandra Sara Sarah Sharon Shirley Silke Silvia Simone
        Sofia Sofía Solange Sonia Sonja Sophia Sophie Stefanie Stephanie Stéphanie Susan Susana Susanne Sylvia Sylvie Tamara
        Tanja Teresa Theresa Tiffany Ursula Ute Valentina Valérie Vanessa Verena Verónica Véronique Victoria Virginie Waltraud
        Wendy Ximena Yolanda Yvonne Zoé""".split(),
    "male-latin": """
        Aaron Adam Adrian Adrien Ahmed Alain Alan Albert Alberto Alejandro Alexander Alexandre Alfonso Alfred Ali Álvaro Andreas
        André Andrés Andrew Ángel Anthony Anton Antoine Antonio Armin Arnaud Arthur Arturo Axel Bastian Benjamin Benoît Bernard
        Bernd Bernhard Björn Brandon Brian Bruce Bruno Carl Carlos César Charles Christian Christoph Christophe Christopher
        Claude Clément Craig Cristian Damien Daniel Darío David Dennis Detlef Didier Diego Dieter Dietmar Dirk Dominik Dominique
        Donald Douglas Dylan Eberhard Edgar Edmund Eduardo Edward Emil Emilio Emmanuel Enrique Eric Éric Erich Erik Ernst
        Esteban Ethan Étienne Eugen Eugene Fabian Fabien Felipe Felix Félix Ferdinand Fernando Florian Francis Francisco
        François Frank Franz Frédéric Friedrich Fritz Gabriel Gary Georg George Georges Gerald Gérard Gerardo Gerhard Gilles
        Gonzalo Gregor Gregory Grégory Guido Guillaume Guillermo Günter Günther Gustav Gustavo Hans Harald Harold Hartmut Hector
        Héctor Heiko Heinrich Heinz Helmut Henri Henry Herbert Hermann Holger Horst Hubert Hugo Ian Ignacio Ivan Iván Jack Jacob
        Jacques Jaime Jakob James Jan Jason Javier Jeffrey Jens Jeremy Jérôme Jerry Jesús Joachim Joaquín Joe Joel Johann
        Johannes John Jonas Jonathan Jorge José Josef Joseph Joshua Juan Jules Julien Julio Jürgen Justin Kai Karl Keith Kenneth
        Kevin Klaus Konrad Kurt Larry Lars Laurent Lawrence Leon Léon Leonardo Lothar Louis Luc Lucas Ludwig Luis Lukas Manfred
        Manuel Marc Marcel Marco Marcos Marcus Mario Mark Markus Martin Mateo Mathieu Matthew Matthias Maurice Max Maximilian
        Michael Michel Miguel Mohamed Mohammed Moritz Nathan Nicholas Nicolas Nicolás Niklas Nils Noah Norbert Olaf Oliver
        Olivier Oscar Óscar Oskar Otto Pablo Pascal Patrick Patrice Paul Pedro Peter Philip Philipp Philippe Pierre Rafael Rainer
        Ralf Ralph Ramón Raphaël Raúl Raymond Reinhard René Ricardo Richard Robert Roberto Rodrigo Roger Roland Rolf Roman Ronald
        Rubén Rudolf Russell Ryan Salvador Samuel Santiago Scott Sean Sébastien Sebastian Sergio Siegfried Simon Stefan Stephan
        Stéphane Stephen Steven Sven Terry Theodor Thierry Thomas Tim Timothy Tobias Tomás Torsten Tyler Udo Ulrich Uwe Vicente
        Victor Víctor Vincent Volker Walter Werner Wilhelm William Wolfgang Xavier Yann Yves Zachary""".split(),
    "female-cyrillic": """
        Алевтина Александра Алёна Алина Алиса Алла Анастасия Ангелина Анна Антонина Арина Валентина Валерия Варвара Вера Вероника
        Виктория Галина Дарья Диана Ева Евгения Екатерина Елена Елизавета Жанна Зинаида Зоя Инна Ирина Карина Кира Клавдия Кристина
        Ксения Лариса Лидия Любовь Людмила Маргарита Марина Мария Надежда Наталия Наталья Нина Оксана Олеся Ольга Полина Раиса
        Регина Римма Светлана Снежана София Софья Таисия Тамара Татьяна Ульяна Элина Эльвира Юлия Яна""".split(),
    "male-cyrillic": """
        Александр Алексей Анатолий Андрей Антон Аркадий Арсений Артём Артур Богдан Борис Вадим Валентин Валерий Василий Виктор
        Виталий Владимир Владислав Всеволод Вячеслав Геннадий Георгий Герман Глеб Григорий Даниил Денис Дмитрий Евгений Егор Захар
        Иван Игорь Илья Кирилл Константин Лев Леонид Максим Марк Матвей Михаил Никита Николай Олег Павел Пётр Родион Роман Руслан
        Семён Сергей Станислав Степан Тимофей Тимур Фёдор Филипп Эдуард Юрий Яков Ярослав""".split(),
}
